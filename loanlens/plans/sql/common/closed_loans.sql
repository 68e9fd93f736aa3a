-- The loan book with NaN as null. It is found as text, because DuckDB may answer `isnan` from
-- Parquet statistics, which leave NaN out.
SELECT * REPLACE (
    if(credit_amount::TEXT LIKE '%nan', NULL, credit_amount) AS credit_amount,
    if(employment_since::TEXT LIKE '%nan', NULL, employment_since) AS employment_since,
    if(income::TEXT LIKE '%nan', NULL, income) AS income,
    if(installment_commitment::TEXT LIKE '%nan', NULL, installment_commitment)
        AS installment_commitment,
    if(residence_since::TEXT LIKE '%nan', NULL, residence_since) AS residence_since,
    if(num_dependents::TEXT LIKE '%nan', NULL, num_dependents) AS num_dependents,
    if(existing_debt::TEXT LIKE '%nan', NULL, existing_debt) AS existing_debt,
    if(balance::TEXT LIKE '%nan', NULL, balance) AS balance,
    if(credit_limit::TEXT LIKE '%nan', NULL, credit_limit) AS credit_limit)
FROM loan_book
