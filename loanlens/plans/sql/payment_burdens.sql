SELECT loan_id, credit_amount / nullif(duration, 0) AS monthly_burden,
    coalesce(credit_amount, 0) * coalesce(duration, 1)
        / coalesce(nullif(median(coalesce(credit_amount, 0)) OVER (), 0), 1) AS burden_filled,
    credit_amount * duration / nullif(median(credit_amount) OVER (), 0) AS burden_unfilled
FROM closed_loans
