SELECT column_name,
    count(*) FILTER (is_missing) AS n_missing,
    100 * n_missing / count(*) AS missing_pct,
    'MCAR (no target to test)' AS pattern
FROM (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (is_valid, submitted_day, received_day)) IS NULL
        FROM distinct_applications)
    ON COLUMNS(*) INTO NAME column_name VALUE is_missing)
GROUP BY column_name
HAVING n_missing > 0
