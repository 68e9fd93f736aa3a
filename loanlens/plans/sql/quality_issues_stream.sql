SELECT since AS week_start, issue_type, column_name, severity, n_affected, n_rows
FROM feed_issues
WHERE span = 'week'
