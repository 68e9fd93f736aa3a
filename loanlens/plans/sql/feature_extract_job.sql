WITH skewed AS (
    SELECT feature FROM export_numbers SEMI JOIN cleaned_export USING (line_id)
    GROUP BY feature HAVING min(x) < max(x) AND abs(skewness(x)) > 2
)
SELECT line_id, target,
    if(credit_amount != 0,
        greatest(0, least(1.5, coalesce(existing_credits, 0) / credit_amount)),
        NULL) AS utilization_ratio,
    coalesce(credit_amount, 0) * coalesce(duration, 1)
        / coalesce(nullif(median(coalesce(credit_amount, 0)) OVER (), 0), 1) AS loan_burden,
    CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
        WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age <= 100 THEN '55+'
    END AS age_group,
    ARRAY(SELECT feature FROM skewed ORDER BY feature) AS logged_columns,
    if('credit_amount' IN (FROM skewed), ln(1 + if(credit_amount < 0, 0, credit_amount)), NULL)
        AS log_credit_amount,
    if('num_dependents' IN (FROM skewed), ln(1 + if(num_dependents < 0, 0, num_dependents)), NULL)
        AS log_num_dependents
FROM cleaned_export
