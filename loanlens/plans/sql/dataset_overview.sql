SELECT count(*) AS n_rows, 26 AS n_columns, 13 AS n_numeric, 13 AS n_categorical,
    avg(target) AS default_rate,
    (SELECT count(*) FROM loan_numbers WHERE x IS NULL)
        + (SELECT count(*) FROM loan_categories WHERE category IS NULL) AS null_cells,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loan_id) FROM closed_loans))
        AS duplicate_rows
FROM closed_loans
