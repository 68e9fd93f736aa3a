SELECT application_id, coalesce(list(slot ORDER BY slot) FILTER (slot NOTNULL), []) AS active_slots,
    (count(*) - count(slot))::INT AS n_unseen, (SELECT count(*) FROM category_slots)::INT AS n_slots
FROM (SELECT DISTINCT * FROM delivered_categories) AS given
LEFT JOIN category_slots AS known
    ON given.feature = known.feature AND given.category IS NOT DISTINCT FROM known.category
GROUP BY application_id
