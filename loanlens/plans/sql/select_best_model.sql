WITH folds AS (
    SELECT model_name, sum(target) AS n1, count(*) - n1 AS n0,
        (sum(target * mid_rank) - n1 * (n1 + 1) / 2) / (n1 * n0) AS auc,
        count(*) FILTER (score > 0.5 AND target = 1) AS tp,
        tp / n1 AS recall,
        2 * tp / (n1 + count(*) FILTER (score > 0.5)) AS f1
    FROM (
        SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
        FROM closed_cases WINDOW upward AS (PARTITION BY model_name, month_start ORDER BY score))
    GROUP BY model_name, month_start
    HAVING n1 > 0 AND n0 > 0
)
SELECT model_name, count(*)::INT AS n_folds,
    avg(auc) AS roc_auc_mean, stddev_pop(auc) AS roc_auc_std,
    avg(recall) AS recall_mean, stddev_pop(recall) AS recall_std,
    avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std,
    row_number() OVER (ORDER BY round(avg(auc), 12) DESC, model_name) = 1 AS is_best
FROM folds
GROUP BY model_name
