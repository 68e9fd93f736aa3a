-- One row per record and number, as written and as parsed.
FROM export_records UNPIVOT INCLUDE NULLS (written FOR feature IN (
    duration, credit_amount, age, existing_credits, installment_commitment, residence_since,
    num_dependents))
SELECT line_id, feature, written,
    CASE WHEN regexp_full_match(written, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(written AS DOUBLE)) THEN try_cast(written AS DOUBLE) END AS x
