WITH listed AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no,
        unnest(raw_names) AS raw_name, unnest(names) AS column_name
    FROM file_headers
), filled AS (
    SELECT file_name, line_id, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
    FROM body_lines WHERE status IN ('record', 'unlabelled')
)
SELECT file_name, column_no, raw_name, column_name,
    column_no > min(column_no) OVER (PARTITION BY file_name, column_name) AS is_shadowed,
    count(cell) AS n_present,
    count(line_id) - count(cell) AS n_null,
    CASE WHEN count(line_id) = 0 OR bool_or(
            NOT regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            OR cell NOTNULL AND isfinite(try_cast(cell AS DOUBLE)) IS NOT TRUE) THEN 'text'
        WHEN n_null = 0 AND NOT bool_or(regexp_matches(cell, '[.eE]')) THEN 'integer'
        ELSE 'float' END AS inferred_type
FROM listed LEFT JOIN filled USING (file_name, column_no)
GROUP BY file_name, column_no, raw_name, column_name
