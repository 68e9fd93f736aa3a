SELECT model_name, branch_id, n_rows,
    first(here.threshold ORDER BY here.cost, here.threshold) AS branch_threshold,
    min(here.cost) AS branch_cost,
    overall.threshold AS overall_threshold,
    min(here.cost) FILTER (here.threshold = overall.threshold) AS overall_cost,
    overall_cost - branch_cost AS saving
FROM (
    SELECT model_name, branch_id, threshold, count(*) AS n_rows, sum(10 * fn + fp)::BIGINT AS cost
    FROM case_errors WHERE branch_id IS NOT NULL GROUP BY ALL
) AS here JOIN best_cuts AS overall USING (model_name)
GROUP BY model_name, branch_id, n_rows, overall.threshold
