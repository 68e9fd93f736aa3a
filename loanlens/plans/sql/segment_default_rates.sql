SELECT feature AS column_name,
    row_number() OVER (PARTITION BY feature ORDER BY sum(target) / count(*) DESC, category)::INT
        AS rank_no,
    category AS segment, count(*) AS n_loans, avg(target) AS default_rate,
    (SELECT avg(target) FROM loan_book) AS overall_rate
FROM loan_categories
WHERE category IS NOT NULL
GROUP BY feature, category
QUALIFY rank_no <= 10
