SELECT feature, row_number() OVER (ORDER BY psi DESC, feature)::INT AS rank_no, psi, status, flag,
    action
FROM drift_indexes JOIN (VALUES
    ('stable', 'OK', 'No action needed'),
    ('moderate_shift', 'WARN', 'Investigate feature distribution changes'),
    ('significant_shift', 'ALERT', 'Retrain model with updated data')
) AS verdicts(status, flag, action) USING (status)
WHERE study = 'feed'
