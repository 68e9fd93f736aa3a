SELECT request_id, entry_no,
    max(try_cast(written AS BIGINT)) FILTER (feature = 'duration' AND x NOTNULL) AS duration,
    max(x) FILTER (feature = 'credit_amount') AS credit_amount,
    max(try_cast(written AS BIGINT)) FILTER (feature = 'age' AND x NOTNULL) AS age,
    max(x) FILTER (feature = 'employment_since') AS employment_since,
    max(x) FILTER (feature = 'income') AS income,
    max(try_cast(written AS BIGINT))
        FILTER (feature = 'existing_credits' AND x NOTNULL) AS existing_credits,
    max(x) FILTER (feature = 'installment_commitment') AS installment_commitment,
    max(x) FILTER (feature = 'residence_since') AS residence_since,
    max(x) FILTER (feature = 'num_dependents') AS num_dependents,
    max(category) FILTER (feature = 'housing') AS housing,
    max(category) FILTER (feature = 'purpose') AS purpose,
    max(category) FILTER (feature = 'checking_status') AS checking_status,
    max(category) FILTER (feature = 'credit_history') AS credit_history,
    max(category) FILTER (feature = 'savings_status') AS savings_status,
    max(category) FILTER (feature = 'employment') AS employment,
    max(category) FILTER (feature = 'personal_status') AS personal_status,
    max(category) FILTER (feature = 'other_parties') AS other_parties,
    max(category) FILTER (feature = 'property_magnitude') AS property_magnitude,
    max(category) FILTER (feature = 'other_payment_plans') AS other_payment_plans,
    max(category) FILTER (feature = 'job') AS job,
    max(category) FILTER (feature = 'own_telephone') AS own_telephone,
    max(category) FILTER (feature = 'foreign_worker') AS foreign_worker,
    coalesce(list(feature || ':' || problem ORDER BY place) FILTER (problem NOTNULL), []) AS errors
FROM entry_cells
GROUP BY request_id, entry_no
