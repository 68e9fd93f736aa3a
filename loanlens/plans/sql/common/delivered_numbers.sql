-- One row per delivered row and number.
FROM delivered_rows UNPIVOT INCLUDE NULLS (x FOR feature IN (
    duration, credit_amount, age, employment_since, income, existing_credits,
    installment_commitment, residence_since, num_dependents))
SELECT application_id, branch_id, submitted_day, received_day, feature, x
