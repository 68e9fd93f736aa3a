SELECT branch_id, count(*) - count(outcome) AS n_pending,
    count(*) FILTER (prediction = 1 AND outcome = 1) AS tp,
    count(*) FILTER (prediction = 1 AND outcome = 0) AS fp,
    count(*) FILTER (prediction = 0 AND outcome = 1) AS fn,
    count(*) FILTER (prediction = 0 AND outcome = 0) AS tn,
    10 * fn + fp AS cost
FROM decided_forms LEFT JOIN latest_reports USING (application_id)
WHERE is_valid AND branch_id IS NOT NULL
GROUP BY branch_id
