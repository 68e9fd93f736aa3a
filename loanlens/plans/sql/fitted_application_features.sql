SELECT application_id, 'dti_ratio' AS feature,
    if(income != 0, least(1, coalesce(credit_amount, 0) / income), NULL) AS feature_value
FROM distinct_applications
UNION ALL
SELECT application_id, 'loan_burden', coalesce(credit_amount, 0) * coalesce(duration, 1)
    / (SELECT coalesce(nullif(median(coalesce(credit_amount, 0)), 0), 1) FROM closed_loans)
FROM distinct_applications
UNION ALL
SELECT DISTINCT application_id, 'log_' || feature, ln(1 + if(x < 0, 0, x))
FROM delivered_numbers JOIN loan_skewness USING (feature)
WHERE abs(skewness) > 2
