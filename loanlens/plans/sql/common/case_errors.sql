-- Each closed case at each of the 90 thresholds.
SELECT model_name, branch_id, month_start, score, target, step_no::INT AS step_no,
    0.05::DOUBLE + step_no * '0.010000000000000002'::DOUBLE AS threshold,
    (score >= threshold)::INT AS predicted,
    target * (1 - predicted) AS fn,
    (1 - target) * predicted AS fp
FROM (SELECT *, unnest(range(90)) AS step_no FROM closed_cases)
