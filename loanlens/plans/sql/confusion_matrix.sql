SELECT model_name, actual, predicted, threshold,
    count(*) FILTER (target = actual AND (score >= threshold)::INT = predicted) AS n_rows
FROM closed_cases JOIN (
    SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM best_cuts
) USING (model_name)
GROUP BY ALL
