SELECT challenger, primary_prediction, challenger_prediction, count(*) AS n_cases,
    count(*) FILTER (target = 1) AS n_defaults, count(*) FILTER (target = 0) AS n_repaid,
    coalesce(sum(if(challenger_prediction = 1, 1 - target, 10 * target)
        - if(primary_prediction = 1, 1 - target, 10 * target)), 0)::BIGINT AS cost_change
FROM (
    SELECT other.model_name AS challenger, (main.score >= 0.35)::INT AS primary_prediction,
        (other.score >= 0.35)::INT AS challenger_prediction, main.target
    FROM past_scores AS main JOIN past_scores AS other USING (case_id)
    WHERE main.model_name = 'linear_v1' AND other.model_name != 'linear_v1')
GROUP BY ALL
