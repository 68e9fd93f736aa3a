-- The lines after the headers, with what they are and with missing tokens as null.
SELECT line_id, file_name, names,
    CASE WHEN line = '' THEN 'blank'
        WHEN NOT coalesce(len(fields) = len(names), false) THEN 'malformed'
        WHEN NOT list_contains(names, 'class') THEN 'unlabelled'
        ELSE 'record' END AS status,
    list_transform(fields, lambda field: if(list_contains([
        '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NaN', 'nan', '-NaN', '-nan',
        'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ], field), NULL, field)) AS cells
FROM split_lines LEFT JOIN file_headers USING (file_name)
WHERE line_no > 1
