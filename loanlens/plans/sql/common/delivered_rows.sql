-- Applications as delivered, with NaN as null and their UTC dates.
SELECT *,
    coalesce(duration >= 1 AND credit_amount > 0 AND age >= 18, false) AS is_valid,
    make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day,
    make_timestamp(epoch_us(received_at))::DATE AS received_day
FROM (
    SELECT * REPLACE (
        if(credit_amount::TEXT LIKE '%nan', NULL, credit_amount) AS credit_amount,
        if(employment_since::TEXT LIKE '%nan', NULL, employment_since) AS employment_since,
        if(income::TEXT LIKE '%nan', NULL, income) AS income,
        if(installment_commitment::TEXT LIKE '%nan', NULL, installment_commitment)
            AS installment_commitment,
        if(residence_since::TEXT LIKE '%nan', NULL, residence_since) AS residence_since,
        if(num_dependents::TEXT LIKE '%nan', NULL, num_dependents) AS num_dependents)
    FROM applications)
