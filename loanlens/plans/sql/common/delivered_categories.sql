-- One row per delivered row and category column.
FROM delivered_rows UNPIVOT INCLUDE NULLS (category FOR feature IN (
    housing, purpose, checking_status, credit_history, savings_status, employment, personal_status,
    other_parties, property_magnitude, other_payment_plans, job, own_telephone, foreign_worker))
SELECT application_id, received_day, feature, category
