SELECT branch_id, shares.feature, n_current, out_of_range_share, psi, status
FROM (
    SELECT branch_id, feature, avg((x NOT BETWEEN lo AND hi)::INT) AS out_of_range_share
    FROM (SELECT DISTINCT * FROM delivered_numbers)
    JOIN (SELECT feature, min(x) AS lo, max(x) AS hi FROM loan_numbers GROUP BY ALL) USING (feature)
    GROUP BY ALL
) AS shares
JOIN drift_indexes AS measured
    ON study = 'branch' AND segment = branch_id::VARCHAR AND measured.feature = shares.feature
WHERE n_baseline > 0 AND n_current > 0
