SELECT * EXCLUDE (target) FROM loan_ratios
