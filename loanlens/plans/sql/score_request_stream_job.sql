SELECT request_id, if(p IS NULL, 'rejected', 'scored') AS status, default_probability,
    risk_category, threshold, prediction, adverse_action_reasons
FROM (SELECT DISTINCT request_id FROM scoring_requests WHERE endpoint != 'batch')
LEFT JOIN (SELECT * FROM decided_forms WHERE errors = []) USING (request_id)
