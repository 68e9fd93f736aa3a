-- One row per loan and number.
FROM closed_loans UNPIVOT INCLUDE NULLS (x FOR feature IN (
    duration, credit_amount, age, employment_since, income, existing_credits,
    installment_commitment, residence_since, num_dependents, existing_debt, balance, credit_limit))
SELECT loan_id, target, feature, x
