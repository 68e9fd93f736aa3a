SELECT file_name,
    file_name IN (SELECT file_name FROM file_headers WHERE 'class' IN names) AS is_labelled,
    count(status) AS n_lines,
    count(*) FILTER (status = 'blank') AS n_blank,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    count(*) FILTER (status = 'unlabelled') AS n_unlabelled,
    count(*) FILTER (status = 'record' AND target IS NULL) AS n_repeated,
    count(target) AS n_kept
FROM (SELECT DISTINCT file_name FROM extract_lines)
LEFT JOIN body_lines USING (file_name)
LEFT JOIN cleaned_export USING (line_id)
GROUP BY file_name
