SELECT DISTINCT feature,
    (dense_rank() OVER (PARTITION BY feature ORDER BY edge) - 1)::INT AS edge_no,
    edge
FROM (
    SELECT feature,
        round(unnest(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])), 9)
            AS edge
    FROM loan_numbers GROUP BY feature)
