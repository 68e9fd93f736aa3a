WITH classes AS (
    SELECT model_name, class::VARCHAR AS label,
        coalesce(avg((target = class)::INT) FILTER (predicted = class), 0) AS "precision",
        coalesce(avg((predicted = class)::INT) FILTER (target = class), 0) AS recall,
        if(recall = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
        count(*) FILTER (target = class) AS support,
        avg((target = predicted)::INT) AS accuracy
    FROM (
        SELECT model_name, target, (score >= threshold)::INT AS predicted, unnest([0, 1]) AS class
        FROM closed_cases JOIN best_cuts USING (model_name))
    GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT,
    max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg',
    weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
