SELECT min(loan_id) AS loan_id, count(*) AS n_rows, * EXCLUDE (loan_id)
FROM closed_loans
GROUP BY ALL
