SELECT coalesce(class, '') AS class_text, (class IS NOT DISTINCT FROM 'bad')::INT AS target,
    count(*) AS n_records, count(DISTINCT file_name) AS n_files,
    count(*) / sum(count(*)) OVER () AS share
FROM export_records
GROUP BY class
