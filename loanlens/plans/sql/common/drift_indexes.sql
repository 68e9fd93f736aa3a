SELECT * EXCLUDE (exact), round(exact, 4) AS psi,
    CASE WHEN exact < 0.10 THEN 'stable' WHEN exact < 0.25 THEN 'moderate_shift'
        ELSE 'significant_shift' END AS status
FROM (
    SELECT study, segment, feature, n_baseline, n_current,
        coalesce(sum((current_share - baseline_share) * ln(current_share / baseline_share)), 0)
            AS exact
    FROM drift_bins
    GROUP BY ALL)
