-- The quality issues of the whole feed, of each week and of each day of arrival.
WITH periods AS (
    SELECT received_day, unnest(['feed', 'week', 'day']) AS span,
        unnest([DATE '1970-01-01', date_trunc('week', received_day)::DATE, received_day]) AS since
    FROM (SELECT DISTINCT received_day FROM delivered_rows)
), sizes AS (
    SELECT span, since, count(*) AS n_rows, count(DISTINCT (
        duration, credit_amount, age, employment_since, income, existing_credits,
        installment_commitment, residence_since, num_dependents, housing, purpose, checking_status,
        credit_history, savings_status, employment, personal_status, other_parties,
        property_magnitude, other_payment_plans, job, own_telephone, foreign_worker)) AS n_distinct
    FROM delivered_rows JOIN periods USING (received_day) GROUP BY ALL
), per_field AS (
    SELECT span, since, feature, count(*) FILTER (x IS NULL) AS n_null,
        count(*) FILTER (x < 0) AS n_negative, min(x) AS lowest, count(*) AS n
    FROM (
        SELECT received_day, feature, x FROM delivered_numbers
        UNION ALL
        SELECT received_day, feature, length(category) FROM delivered_categories
    ) JOIN periods USING (received_day) GROUP BY ALL
)
SELECT issues.*, n_rows FROM (
    SELECT span, since, 'missing_values' AS issue_type, feature AS column_name,
        if(n_null * 5 < n, 'warning', 'critical') AS severity, n_null AS n_affected,
        NULL::DOUBLE AS min_value
    FROM per_field WHERE n_null * 20 > n
    UNION ALL
    SELECT span, since, 'duplicates', NULL, 'warning', n_rows - n_distinct, NULL
    FROM sizes WHERE n_rows > n_distinct
    UNION ALL
    SELECT span, since, 'out_of_range', feature, 'critical', n_negative, lowest
    FROM per_field
    WHERE n_negative > 0 AND feature IN ('age', 'income', 'credit_amount', 'duration')
) AS issues JOIN sizes USING (span, since)
