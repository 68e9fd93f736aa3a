-- What each term adds to an application's log-odds, against the mean of all applications.
SELECT form_id AS application_id, term, feature,
    weight * (value - avg(value) OVER (PARTITION BY term)) AS attribution,
    weight * avg(value) OVER (PARTITION BY term) AS mean_points
FROM term_values
WHERE entry_no = -1
