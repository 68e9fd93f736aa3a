WITH counts AS (
    SELECT feature, category, count(DISTINCT application_id) AS n,
        category IS NOT NULL AND NOT EXISTS (
            FROM loan_categories AS seen
            WHERE seen.feature = given.feature AND seen.category = given.category) AS is_unseen
    FROM delivered_categories AS given
    GROUP BY feature, category
)
SELECT feature AS column_name,
    coalesce(sum(n) FILTER (is_unseen), 0)::BIGINT AS n_unseen,
    n_unseen / sum(n) AS unseen_share,
    count(*) FILTER (is_unseen) AS distinct_unseen,
    first(category ORDER BY n DESC, category) FILTER (is_unseen) AS top_value,
    coalesce(max(n) FILTER (is_unseen), 0) AS top_count
FROM counts
GROUP BY feature
