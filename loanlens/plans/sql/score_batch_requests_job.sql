SELECT request_id, entry_no, count(*) OVER request::INT AS batch_count, default_probability,
    risk_category, threshold, prediction, adverse_action_reasons
FROM decided_forms
WHERE request_id IN (SELECT request_id FROM scoring_requests WHERE endpoint = 'batch')
WINDOW request AS (PARTITION BY request_id)
QUALIFY bool_and(errors = []) OVER request
