SELECT feature AS model_name, try_cast(segment AS DATE) AS month_start, n_current AS n_scores, psi,
    status
FROM drift_indexes
WHERE study = 'score'
