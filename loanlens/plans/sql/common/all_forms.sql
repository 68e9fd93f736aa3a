-- All that the scorecard is applied to, with its derived features. The feed has entry number -1.
SELECT *,
    if(income != 0, least(1, coalesce(credit_amount, 0) / income), NULL) AS dti_ratio,
    coalesce(credit_amount, 0) * coalesce(duration, 1) / nullif(income, 0) AS loan_burden,
    ln(1 + if(credit_amount < 0, 0, credit_amount)) AS log_credit_amount,
    CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
        WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age <= 100 THEN '55+'
    END AS age_group
FROM (
    SELECT application_id AS form_id, -1 AS entry_no, * FROM distinct_applications
    UNION ALL BY NAME
    SELECT request_id AS form_id, * FROM typed_entries)
