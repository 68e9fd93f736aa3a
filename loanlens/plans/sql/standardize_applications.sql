SELECT application_id,
    max(z) FILTER (feature = 'duration') AS z_duration,
    max(z) FILTER (feature = 'credit_amount') AS z_credit_amount,
    max(z) FILTER (feature = 'age') AS z_age,
    max(z) FILTER (feature = 'employment_since') AS z_employment_since,
    max(z) FILTER (feature = 'income') AS z_income,
    max(z) FILTER (feature = 'existing_credits') AS z_existing_credits,
    max(z) FILTER (feature = 'installment_commitment') AS z_installment_commitment,
    max(z) FILTER (feature = 'residence_since') AS z_residence_since,
    max(z) FILTER (feature = 'num_dependents') AS z_num_dependents
FROM (
    SELECT application_id, feature, (x - mean) / deviation AS z
    FROM delivered_numbers LEFT JOIN (
        SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
        FROM loan_numbers GROUP BY feature
    ) USING (feature))
GROUP BY application_id
