WITH monthly AS (
    SELECT model_name, month_start, threshold, count(*) AS n_rows,
        sum(10 * fn + fp)::BIGINT AS cost,
        sum(if(score >= 0.35, 1 - target, 10 * target))::BIGINT AS standard_cost
    FROM case_errors GROUP BY ALL
)
SELECT model_name, month_start, n_rows,
    first(threshold ORDER BY past_cost, threshold) AS tuned_threshold,
    first(cost ORDER BY past_cost, threshold) AS tuned_cost,
    standard_cost, min(cost) AS hindsight_cost
FROM (
    SELECT this.*, sum(past.cost) AS past_cost
    FROM monthly AS this JOIN monthly AS past USING (model_name, threshold)
    WHERE past.month_start < this.month_start GROUP BY ALL)
GROUP BY ALL
