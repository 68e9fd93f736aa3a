SELECT try_cast(segment AS DATE) AS week_start, feature, n_baseline, n_current, psi, status
FROM drift_indexes
WHERE study = 'week on week'
