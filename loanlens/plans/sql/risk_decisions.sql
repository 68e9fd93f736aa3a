SELECT case_id, model_name, round_even(score, 4) AS default_probability,
    ['Low Risk', 'Medium Risk', 'High Risk', 'Very High Risk'][band_no] AS risk_category,
    0.35::DOUBLE AS threshold, (score >= 0.35)::INT AS prediction
FROM past_scores
