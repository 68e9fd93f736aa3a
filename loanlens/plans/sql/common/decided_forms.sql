-- Each form with the scorecard's probability p and the decision that follows.
SELECT *,
    round(p, 4) AS default_probability,
    CASE WHEN p < 0.15 THEN 'Low Risk' WHEN p < 0.35 THEN 'Medium Risk'
        WHEN p < 0.60 THEN 'High Risk' ELSE 'Very High Risk' END AS risk_category,
    0.35::DOUBLE AS threshold,
    (p >= 0.35)::INT AS prediction,
    if(broken = [] AND p > 0.35, ['Combined risk factors exceed threshold'], broken)
        AS adverse_action_reasons
FROM (
    SELECT all_forms.*,
        1 / (1 + exp(-coalesce(points, 0)
            - (SELECT weight FROM scorecard_terms WHERE kind = 'intercept'))) AS p,
        list_filter([
            if(credit_amount > 10000, 'High loan amount requested', NULL),
            if(duration > 36, 'Long loan duration', NULL),
            if(age < 25, 'Limited credit history (young applicant)', NULL),
            if(existing_credits > 3, 'High number of existing credits', NULL),
            if(income NOTNULL AND credit_amount / greatest(income, 1) > 0.3,
                'High debt-to-income ratio', NULL)
        ], lambda reason: reason NOTNULL) AS broken
    FROM all_forms LEFT JOIN (
        SELECT form_id, entry_no, sum(weight * value) AS points FROM term_values GROUP BY ALL
    ) USING (form_id, entry_no))
