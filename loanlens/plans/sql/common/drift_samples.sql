-- The baseline and current values of every drift comparison, by study, segment and feature.
WITH training AS (
    SELECT feature, list(x) AS baseline FROM loan_numbers GROUP BY feature
), once AS (
    SELECT DISTINCT * FROM delivered_numbers
), weeks AS (
    SELECT date_trunc('week', submitted_day)::DATE AS week, feature, list(x) AS xs
    FROM once WHERE submitted_day IS NOT NULL GROUP BY ALL
), months AS (
    SELECT month_start, model_name, list(score) AS xs FROM past_scores GROUP BY ALL
)
SELECT 'feed' AS study, '' AS segment, feature, baseline, xs AS now
FROM (SELECT feature, list(x) AS xs FROM delivered_numbers GROUP BY ALL)
LEFT JOIN training USING (feature)
UNION ALL
SELECT 'branch', branch_id::VARCHAR, feature, baseline, xs
FROM (SELECT branch_id, feature, list(x) AS xs FROM once WHERE branch_id NOTNULL GROUP BY ALL)
LEFT JOIN training USING (feature)
UNION ALL
SELECT 'week', week::VARCHAR, feature, baseline, xs FROM weeks LEFT JOIN training USING (feature)
UNION ALL
SELECT 'week on week', this.week::VARCHAR, this.feature, prior.xs, this.xs
FROM weeks AS this
JOIN weeks AS prior ON prior.week + 7 = this.week AND prior.feature = this.feature
UNION ALL
SELECT 'score', month_start::VARCHAR, model_name,
    first(xs) OVER (PARTITION BY model_name ORDER BY month_start), xs
FROM months
