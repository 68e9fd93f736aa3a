SELECT application_id, term, if(abs(attribution) < 1e-9, 0, attribution) AS attribution,
    sum(mean_points) OVER (PARTITION BY application_id)
        + (SELECT weight FROM scorecard_terms WHERE kind = 'intercept') AS base_value
FROM term_attributions
