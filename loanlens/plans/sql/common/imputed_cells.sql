-- Each missing number of the loan book, filled by comparing its loan with every other.
WITH gaps AS (
    SELECT loan_id, feature, mean
    FROM (SELECT *, avg(x) OVER (PARTITION BY feature) AS mean FROM loan_numbers)
    WHERE x IS NULL AND mean IS NOT NULL
), distances AS (
    SELECT a.loan_id, b.loan_id AS donor_id, list_avg([
        (a.duration - b.duration) ** 2,
        (a.credit_amount - b.credit_amount) ** 2,
        (a.age - b.age) ** 2,
        (a.employment_since - b.employment_since) ** 2,
        (a.income - b.income) ** 2,
        (a.existing_credits - b.existing_credits) ** 2,
        (a.installment_commitment - b.installment_commitment) ** 2,
        (a.residence_since - b.residence_since) ** 2,
        (a.num_dependents - b.num_dependents) ** 2,
        (a.existing_debt - b.existing_debt) ** 2,
        (a.balance - b.balance) ** 2,
        (a.credit_limit - b.credit_limit) ** 2
    ]) AS distance
    FROM closed_loans AS a JOIN closed_loans AS b ON a.loan_id != b.loan_id
    WHERE a.loan_id IN (SELECT loan_id FROM gaps)
), donors AS (
    SELECT gaps.loan_id, gaps.feature, min_by(donor.x, (distance, donor_id), 5) AS xs
    FROM gaps JOIN distances USING (loan_id)
    JOIN loan_numbers AS donor ON donor.loan_id = donor_id AND donor.feature = gaps.feature
    WHERE distance IS NOT NULL AND donor.x IS NOT NULL
    GROUP BY ALL
)
SELECT loan_id, feature, coalesce(list_avg(xs), mean) AS imputed,
    coalesce(len(xs), 0)::INT AS n_donors
FROM gaps LEFT JOIN donors USING (loan_id, feature)
