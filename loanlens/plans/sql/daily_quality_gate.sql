SELECT received_day, n_delivered AS n_rows,
    count(*) FILTER (severity = 'warning')::INT AS n_warnings,
    count(*) FILTER (severity = 'critical')::INT AS n_critical,
    count(severity)::INT AS n_issues,
    n_critical = 0 AS passed
FROM (SELECT received_day, count(*) AS n_delivered FROM delivered_rows GROUP BY ALL)
LEFT JOIN feed_issues ON span = 'day' AND since = received_day
GROUP BY received_day, n_delivered
