-- Each comparison's bins with counts and shares. One without bins keeps a row with a null bin.
WITH rounded AS (
    SELECT study, segment, feature,
        list_sort(list_distinct([round(edge, 9) FOR edge IN list_aggregate(
            baseline, 'quantile_cont', [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])
        ])) AS edges,
        coalesce([round(x, 9) FOR x IN baseline IF x NOTNULL], []) AS baseline,
        [round(x, 9) FOR x IN now IF x NOTNULL] AS now
    FROM drift_samples
), sizes AS (
    SELECT study, segment, feature, edges, len(baseline) AS n_baseline, len(now) AS n_current
    FROM rounded
), bins AS (
    SELECT study, segment, feature, unnest(range(len(edges) - 1))::INT AS bin_no,
        unnest(edges[:-2]) AS bin_start, unnest(edges[2:]) AS bin_end,
        edges[1] AS lo, edges[-1] AS hi
    FROM sizes WHERE n_current > 0
), counted AS (
    SELECT study, segment, feature, bin_no, bin_start, bin_end,
        count(*) FILTER (holds AND NOT is_now) AS baseline_count,
        count(*) FILTER (holds AND is_now) AS current_count,
        count(*) FILTER (x NOT BETWEEN lo AND hi) AS n_outside
    FROM (
        SELECT *, if(study = 'branch', least(greatest(x, lo), hi), x) AS placed,
            placed >= bin_start AND (placed < bin_end OR placed = hi AND bin_end = hi) AS holds
        FROM bins JOIN (
            SELECT study, segment, feature, false AS is_now, unnest(baseline) AS x FROM rounded
            UNION ALL
            SELECT study, segment, feature, true, unnest(now) FROM rounded
        ) USING (study, segment, feature))
    GROUP BY ALL
)
SELECT * EXCLUDE (edges),
    (baseline_count / n_baseline + 0.0001)
        / sum(baseline_count / n_baseline + 0.0001) OVER comparison AS baseline_share,
    (current_count / n_current + 0.0001)
        / sum(current_count / n_current + 0.0001) OVER comparison AS current_share
FROM sizes LEFT JOIN counted USING (study, segment, feature)
WINDOW comparison AS (PARTITION BY study, segment, feature)
