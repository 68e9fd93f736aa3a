SELECT *, coalesce(abs(skewness) > 2, false) AS is_selected FROM loan_skewness
