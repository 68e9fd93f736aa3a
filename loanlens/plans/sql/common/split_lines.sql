-- Every line of the export with its unquoted fields, which are null if it breaks the syntax.
SELECT *,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
    END AS fields
FROM extract_lines
