-- Each distinct request with its list of entries, which is null if it is malformed. DuckDB also
-- reads NaN, Infinity and trailing commas, which strict JSON forbids.
SELECT request_id, branch_id, endpoint,
    CASE WHEN endpoint != 'batch' AND json_type(document) = 'OBJECT' THEN [document]
        WHEN endpoint = 'batch' AND json_type(batch) = 'ARRAY' THEN json_extract(batch, '$[*]')
    END AS entries
FROM (
    SELECT *,
        (SELECT arg_max(value, id) FROM json_each(document) WHERE key = 'applications') AS batch
    FROM (
        SELECT DISTINCT request_id, branch_id, endpoint,
            CASE WHEN NOT regexp_matches(
                regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN try_cast(body AS JSON) END AS document
        FROM scoring_requests))
