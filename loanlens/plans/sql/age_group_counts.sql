SELECT group_no, age_group, count(target) AS n_loans, count(*) FILTER (target = 1) AS n_defaults,
    avg(target) AS default_rate
FROM (VALUES (1, '18-25'), (2, '26-35'), (3, '36-45'), (4, '46-55'), (5, '55+'))
    AS listed(group_no, age_group)
LEFT JOIN loan_ratios USING (age_group)
GROUP BY ALL
