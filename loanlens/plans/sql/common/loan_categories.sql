-- One row per loan and category column.
FROM closed_loans UNPIVOT INCLUDE NULLS (category FOR feature IN (
    housing, purpose, checking_status, credit_history, savings_status, employment, personal_status,
    other_parties, property_magnitude, other_payment_plans, job, own_telephone, foreign_worker))
SELECT loan_id, target, feature, category
