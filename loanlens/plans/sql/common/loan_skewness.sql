SELECT feature, count(x) AS n_present,
    CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skewness
FROM loan_numbers
GROUP BY feature
