SELECT feature AS column_name,
    count(*) - count(written) AS n_null,
    count(x) AS n_parsed,
    count(written) - count(x) AS n_unparsed,
    min(x) AS min_value,
    max(x) AS max_value,
    first(written ORDER BY times DESC, written) FILTER (x ISNULL AND written NOTNULL)
        AS top_unparsed
FROM (SELECT *, count(*) OVER (PARTITION BY feature, written) AS times FROM export_numbers)
GROUP BY feature
