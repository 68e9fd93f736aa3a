SELECT model_name, band AS band_no,
    ['Low Risk', 'Medium Risk', 'High Risk', 'Very High Risk'][band] AS risk_category,
    count(*) FILTER (is_in) AS n_scored,
    n_scored / count(*) AS share,
    count(target) FILTER (is_in) AS n_closed,
    count(*) FILTER (is_in AND target = 1) AS n_defaults,
    avg(target) FILTER (is_in) AS default_rate,
    avg(score) FILTER (is_in AND target NOTNULL) AS mean_score
FROM (
    SELECT *, band = band_no AS is_in
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS band FROM past_scores))
GROUP BY model_name, band
