-- Each missing number of the feed, filled by comparing its application with every loan.
WITH gaps AS (
    SELECT DISTINCT application_id, feature, mean
    FROM delivered_numbers
    JOIN (SELECT feature, avg(x) AS mean FROM loan_numbers GROUP BY ALL) USING (feature)
    WHERE x IS NULL AND mean IS NOT NULL
), distances AS (
    SELECT application_id, loan_id, list_avg([
        (a.duration::DOUBLE - b.duration) ** 2,
        (a.credit_amount - b.credit_amount) ** 2,
        (a.age::DOUBLE - b.age) ** 2,
        (a.employment_since - b.employment_since) ** 2,
        (a.income - b.income) ** 2,
        (a.existing_credits::DOUBLE - b.existing_credits) ** 2,
        (a.installment_commitment - b.installment_commitment) ** 2,
        (a.residence_since - b.residence_since) ** 2,
        (a.num_dependents - b.num_dependents) ** 2
    ]) AS distance
    FROM (FROM distinct_applications SEMI JOIN gaps USING (application_id)) AS a, closed_loans AS b
), donors AS (
    SELECT application_id, feature, min_by((loan_id, x), (distance, loan_id), 5) AS nearest
    FROM gaps JOIN distances USING (application_id) JOIN loan_numbers USING (loan_id, feature)
    WHERE distance IS NOT NULL AND x IS NOT NULL
    GROUP BY ALL
)
SELECT application_id, feature,
    list_sort([donor[1] FOR donor IN coalesce(nearest, [])]) AS donor_ids,
    coalesce(list_avg([donor[2] FOR donor IN nearest]), mean) AS imputed
FROM gaps LEFT JOIN donors USING (application_id, feature)
