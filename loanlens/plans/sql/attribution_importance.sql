SELECT row_number() OVER (ORDER BY avg(abs(attribution)) DESC, term)::INT AS rank_no, term,
    avg(abs(attribution)) AS importance
FROM term_attributions
GROUP BY term
QUALIFY rank_no <= 10
