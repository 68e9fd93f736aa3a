WITH ranges AS (
    SELECT feature, target, count(x) AS n, if(min(x) = max(x), 0.5, 0) AS padding,
        min(x) - padding AS lo, max(x) + padding AS hi
    FROM loan_numbers WHERE x IS NOT NULL GROUP BY feature, target
), counts AS (
    SELECT feature, target, least(29, floor(30 * (x - lo) / (hi - lo))) AS bin_no, count(*) AS n_bin
    FROM loan_numbers JOIN ranges USING (feature, target) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT feature, target, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start,
    lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end, coalesce(n_bin, 0) AS n_values,
    n_values / (n * (hi - lo) / 30) AS density
FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges)
LEFT JOIN counts USING (feature, target, bin_no)
