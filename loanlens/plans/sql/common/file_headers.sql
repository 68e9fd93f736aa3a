SELECT file_name, fields AS raw_names,
    list_transform(fields, lambda name: lower(trim(regexp_replace(
        regexp_replace(name, '([A-Z])', '_\1', 'g'), '[^A-Za-z0-9]+', '_', 'g'), '_'))) AS names
FROM split_lines
WHERE line_no = 1
