SELECT model_name, month_start, count(*) AS n_rows,
    count(*) FILTER (score > 0.5 AND target = 1) AS tp,
    count(*) FILTER (score > 0.5 AND target = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND target = 1) AS fn,
    if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM closed_cases
GROUP BY model_name, month_start
