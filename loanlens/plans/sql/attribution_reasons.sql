SELECT application_id,
    row_number() OVER (PARTITION BY application_id ORDER BY sum(attribution) DESC, feature)::INT
        AS rank_no,
    feature, sum(attribution) AS contribution
FROM term_attributions
WHERE application_id IN (SELECT application_id FROM decided_forms WHERE is_valid AND prediction = 1)
GROUP BY application_id, feature
HAVING contribution > 0
QUALIFY rank_no <= 3
