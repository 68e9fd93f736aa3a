SELECT parsed.*,
    housing, purpose, checking_status, credit_history, savings_status, employment, personal_status,
    other_parties, property_magnitude, other_payment_plans, job, own_telephone, foreign_worker,
    (class IS NOT DISTINCT FROM 'bad')::INT AS target
FROM (
    SELECT min(line_id) AS line_id, * EXCLUDE (line_id, file_name) FROM export_records GROUP BY ALL
) JOIN (
    SELECT line_id,
        max(x) FILTER (feature = 'duration') AS duration,
        max(x) FILTER (feature = 'credit_amount') AS credit_amount,
        max(x) FILTER (feature = 'age') AS age,
        max(x) FILTER (feature = 'existing_credits') AS existing_credits,
        max(x) FILTER (feature = 'installment_commitment') AS installment_commitment,
        max(x) FILTER (feature = 'residence_since') AS residence_since,
        max(x) FILTER (feature = 'num_dependents') AS num_dependents
    FROM export_numbers GROUP BY line_id
) AS parsed USING (line_id)
