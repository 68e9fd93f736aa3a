SELECT column_name, 'numeric' AS kind, count(x) AS n_present, count(*) - count(x) AS n_null,
    avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value, median(x) AS median,
    max(x) AS max_value, nullif(corr(x, label), 'NaN') AS target_corr
FROM (SELECT *, target AS label FROM cleaned_export) UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    duration, credit_amount, age, existing_credits, installment_commitment, residence_since,
    num_dependents, target))
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'categorical' AS kind, count(x) AS n_present, count(*) - count(x) AS n_null,
    count(DISTINCT x) AS n_distinct,
    first(x ORDER BY rate DESC, x) FILTER (x NOTNULL) AS riskiest_value,
    max(rate) FILTER (x NOTNULL) AS riskiest_rate
FROM (
    SELECT *, sum(target) OVER segment / count(*) OVER segment AS rate
    FROM cleaned_export UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        housing, purpose, checking_status, credit_history, savings_status, employment,
        personal_status, other_parties, property_magnitude, other_payment_plans, job, own_telephone,
        foreign_worker))
    WINDOW segment AS (PARTITION BY column_name, x))
GROUP BY column_name
