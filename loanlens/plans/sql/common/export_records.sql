-- The records of labelled files, as text.
SELECT line_id, file_name,
    cells[list_position(names, 'duration')] AS duration,
    cells[list_position(names, 'credit_amount')] AS credit_amount,
    cells[list_position(names, 'age')] AS age,
    cells[list_position(names, 'existing_credits')] AS existing_credits,
    cells[list_position(names, 'installment_commitment')] AS installment_commitment,
    cells[list_position(names, 'residence_since')] AS residence_since,
    cells[list_position(names, 'num_dependents')] AS num_dependents,
    cells[list_position(names, 'housing')] AS housing,
    cells[list_position(names, 'purpose')] AS purpose,
    cells[list_position(names, 'checking_status')] AS checking_status,
    cells[list_position(names, 'credit_history')] AS credit_history,
    cells[list_position(names, 'savings_status')] AS savings_status,
    cells[list_position(names, 'employment')] AS employment,
    cells[list_position(names, 'personal_status')] AS personal_status,
    cells[list_position(names, 'other_parties')] AS other_parties,
    cells[list_position(names, 'property_magnitude')] AS property_magnitude,
    cells[list_position(names, 'other_payment_plans')] AS other_payment_plans,
    cells[list_position(names, 'job')] AS job,
    cells[list_position(names, 'own_telephone')] AS own_telephone,
    cells[list_position(names, 'foreign_worker')] AS foreign_worker,
    cells[list_position(names, 'class')] AS class
FROM body_lines
WHERE status = 'record'
