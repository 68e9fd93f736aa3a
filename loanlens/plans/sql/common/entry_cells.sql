-- One row per entry and form field, with its typed value and its problem, if any.
WITH listed AS (
    SELECT request_id, (generate_subscripts(entries, 1) - 1)::INT AS entry_no,
        unnest(entries) AS entry
    FROM request_entries
), given AS (
    SELECT request_id, entry_no, key AS feature, type, value ->> '$' AS written
    FROM listed, json_each(entry)
    QUALIFY row_number() OVER (PARTITION BY request_id, entry_no, key ORDER BY id DESC) = 1
), typed AS (
    SELECT request_id, entry_no, feature, place, written,
        CASE WHEN place > 12 AND type = 'VARCHAR' THEN written END AS category,
        try_cast(written AS DOUBLE) AS number,
        CASE WHEN place <= 9 AND isfinite(number)
            AND regexp_full_match(written, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND (feature NOT IN ('duration', 'age', 'existing_credits')
                OR number = floor(number) AND try_cast(written AS BIGINT) IS NOT NULL)
        THEN number END AS x
    FROM listed
    JOIN column_places ON place <= 9 OR place BETWEEN 13 AND 25
    LEFT JOIN given USING (request_id, entry_no, feature)
)
SELECT *,
    CASE WHEN written IS NOT NULL AND x IS NULL AND category IS NULL THEN 'type'
        WHEN written IS NULL AND feature IN ('duration', 'credit_amount', 'age') THEN 'missing'
        WHEN feature = 'duration' AND x < 1 OR feature = 'credit_amount' AND x <= 0
            OR feature = 'age' AND x < 18 THEN 'range' END AS problem
FROM typed
