-- One row per form and scorecard term other than the intercept.
SELECT form_id, entry_no, term, feature, weight, coalesce((x - center) / spread, 0) AS value
FROM all_forms UNPIVOT INCLUDE NULLS (x FOR feature IN (
    duration, credit_amount, age, employment_since, income, existing_credits,
    installment_commitment, residence_since, num_dependents, dti_ratio, loan_burden,
    log_credit_amount))
JOIN scorecard_terms USING (feature)
WHERE kind = 'num'
UNION ALL
SELECT form_id, entry_no, term, feature, weight, (given IS NOT DISTINCT FROM category)::DOUBLE
FROM all_forms UNPIVOT INCLUDE NULLS (given FOR feature IN (
    housing, purpose, checking_status, credit_history, savings_status, employment, personal_status,
    other_parties, property_magnitude, other_payment_plans, job, own_telephone, foreign_worker,
    age_group))
JOIN scorecard_terms USING (feature)
WHERE kind = 'cat'
