-- The input matrix of the loan book, with one row per loan and column.
WITH filled AS (
    SELECT loan_id, feature, place, x AS given, coalesce(x, imputed) AS x
    FROM loan_numbers JOIN column_places USING (feature)
    LEFT JOIN imputed_cells USING (loan_id, feature)
    WHERE coalesce(x, imputed) IS NOT NULL
), scaled AS (
    SELECT *, if(min(given) OVER same = max(given) OVER same, 0,
        (x - avg(x) OVER same) / stddev_pop(x) OVER same) AS z
    FROM filled WINDOW same AS (PARTITION BY feature)
)
SELECT loan_id, (dense_rank() OVER (ORDER BY place) - 1)::INT AS slot,
    'num__' || feature AS slot_name, if(abs(z) < 1e-9, 0, z) AS slot_value
FROM scaled
UNION ALL
SELECT loan_id, (slot + (SELECT count(DISTINCT feature) FROM filled))::INT, slot_name, 1
FROM loan_categories AS given JOIN category_slots AS known
    ON given.feature = known.feature AND given.category IS NOT DISTINCT FROM known.category
