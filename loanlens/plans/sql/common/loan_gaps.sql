-- The nulls of each column of the loan book, and whether they go with default.
SELECT feature AS column_name,
    count(*) FILTER (is_missing) AS n_missing,
    100 * n_missing / count(*) AS missing_pct,
    avg(target) FILTER (is_missing) AS rate_missing,
    avg(target) FILTER (NOT is_missing) AS rate_present,
    abs(rate_missing - rate_present) AS rate_gap,
    if(rate_gap > 0.05, 'MNAR', 'MCAR') AS pattern
FROM (
    SELECT feature, target, x IS NULL AS is_missing FROM loan_numbers
    UNION ALL
    SELECT feature, target, category IS NULL FROM loan_categories)
GROUP BY feature
HAVING n_missing > 0
