WITH cells AS (
    SELECT * FROM (
        SELECT loan_id, feature, x FROM loan_numbers
        UNION ALL
        SELECT loan_id, 'target', target FROM loan_book
    ) JOIN column_places USING (feature)
)
SELECT a.feature AS column_a, b.feature AS column_b, count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b ON a.loan_id = b.loan_id AND a.place > b.place
GROUP BY ALL
