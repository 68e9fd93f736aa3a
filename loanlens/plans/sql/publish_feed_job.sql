SELECT bool_and(severity != 'critical') OVER () AS is_published,
    issue_type, column_name, severity, n_affected, 100 * n_affected / n_rows AS affected_pct,
    min_value
FROM feed_issues
WHERE span = 'feed'
