SELECT branch_id, if(endpoint = 'batch', 'batch', 'single') AS kind, count(*) AS n_requests,
    count(*) FILTER (entries ISNULL) AS n_malformed,
    count(n_invalid) AS n_rejected,
    count(entries) FILTER (n_invalid ISNULL) AS n_accepted,
    coalesce(sum(len(entries)) FILTER (n_invalid ISNULL), 0)::BIGINT AS entries_accepted,
    coalesce(sum(n_invalid), 0)::BIGINT AS entries_invalid,
    coalesce(sum(len(entries) - n_invalid), 0)::BIGINT AS entries_lost
FROM request_entries LEFT JOIN (
    SELECT request_id, count(*) AS n_invalid FROM typed_entries WHERE errors != [] GROUP BY ALL
) USING (request_id)
WHERE branch_id IS NOT NULL
GROUP BY ALL
