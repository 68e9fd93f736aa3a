WITH judged AS (
    SELECT date_trunc('month', submitted_day)::DATE AS month_start, prediction, outcome,
        (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
    FROM decided_forms LEFT JOIN latest_reports USING (application_id)
    WHERE is_valid AND submitted_at IS NOT NULL
    WINDOW upward AS (PARTITION BY month_start, outcome IS NULL ORDER BY default_probability)
)
SELECT month_start, count(*) AS n_applications, count(outcome) AS n_outcomes,
    count(*) FILTER (prediction = 1 AND outcome = 1) AS tp,
    count(*) FILTER (prediction = 1 AND outcome = 0) AS fp,
    count(*) FILTER (prediction = 0 AND outcome = 1) AS fn,
    count(*) FILTER (prediction = 0 AND outcome = 0) AS tn,
    10 * fn + fp AS cost,
    (sum(outcome * mid_rank) - (tp + fn) * (tp + fn + 1) / 2)
        / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
FROM judged
GROUP BY month_start
