SELECT * FROM loan_gaps
