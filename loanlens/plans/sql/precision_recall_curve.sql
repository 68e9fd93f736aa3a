SELECT DISTINCT model_name,
    dense_rank() OVER (PARTITION BY model_name ORDER BY score) - 1 AS point_no,
    score AS threshold,
    avg(target) OVER downward AS "precision",
    coalesce(sum(target) OVER downward / nullif(sum(target) OVER (PARTITION BY model_name), 0), 1)
        AS recall
FROM closed_cases
WINDOW downward AS (PARTITION BY model_name ORDER BY score DESC)
UNION ALL
SELECT model_name, count(DISTINCT score), NULL, 1, 0 FROM closed_cases GROUP BY model_name
