SELECT submitted_day, risk_category, count(*) AS n_applications,
    count(*) FILTER (received_day > submitted_day) AS n_late, sum(credit_amount) AS total_amount,
    avg(p) AS mean_probability
FROM decided_forms
WHERE is_valid AND submitted_at IS NOT NULL
GROUP BY submitted_day, risk_category
