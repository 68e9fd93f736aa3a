WITH cells AS (
    SELECT DISTINCT application_id, received_day, feature, place, x
    FROM delivered_numbers JOIN column_places USING (feature)
)
SELECT span, date_trunc(span, a.received_day)::DATE AS since,
    a.feature AS column_a, b.feature AS column_b, count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b ON a.application_id = b.application_id AND a.place > b.place,
    unnest(['week', 'quarter']) AS spans(span)
GROUP BY ALL
