SELECT loan_id, target,
    if(income != 0,
        least(1, (coalesce(existing_debt, 0) + coalesce(credit_amount, 0)) / income),
        NULL) AS dti_ratio,
    if(credit_limit != 0,
        greatest(0, least(1.5, coalesce(balance, 0) / credit_limit)),
        NULL) AS utilization_ratio,
    coalesce(credit_amount, 0) * coalesce(duration, 1) / nullif(income, 0) AS loan_burden,
    CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
        WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age <= 100 THEN '55+'
    END AS age_group
FROM closed_loans
