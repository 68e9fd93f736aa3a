SELECT (SELECT count(*) FROM applications) AS n_rows,
    count(*) FILTER (severity = 'warning')::INT AS n_warnings,
    count(*) FILTER (severity = 'critical')::INT AS n_critical,
    count(*)::INT AS n_issues,
    n_critical = 0 AS passed
FROM feed_issues
WHERE span = 'feed'
