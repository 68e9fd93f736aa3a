-- A leaf is reached if each term above it lies in a range. A set of such terms is a bit mask.
WITH ranges AS (
    SELECT leaf_id, leaf_value, term,
        (1 << (row_number() OVER (PARTITION BY leaf_id ORDER BY term) - 1))::INT AS own_bit,
        coalesce(max(threshold) FILTER (turn = 'R'), '-inf') AS low,
        coalesce(min(threshold) FILTER (turn = 'L'), 'inf') AS high
    FROM (
        SELECT leaf.node_id AS leaf_id, leaf.leaf_value, node.term, node.threshold,
            leaf.node_path[length(node.node_path) + 1] AS turn
        FROM tree_nodes AS leaf JOIN tree_nodes AS node USING (tree_no)
        WHERE leaf.is_leaf AND NOT node.is_leaf AND starts_with(leaf.node_path, node.node_path)
    )
    GROUP BY leaf_id, leaf_value, term
), failures AS MATERIALIZED (
    SELECT form_id, leaf_id, bit_or(if(value > low AND value <= high, 0, own_bit)) AS failed
    FROM term_values JOIN ranges USING (term) WHERE entry_no = -1 GROUP BY ALL
), shares AS (
    SELECT leaf_id, failed, bit_count(failed)::INT AS n_failed,
        count(*) / (SELECT count(*) FROM distinct_applications) AS share
    FROM failures GROUP BY leaf_id, failed
), stakes AS (
    -- Terms take their own values in any order. In some orders, this one opens or shuts the leaf.
    SELECT leaf_id, own.failed, term, sum(
        leaf_value * other.share * factorial(own.n_failed) * factorial(other.n_failed)
        / factorial(own.n_failed + other.n_failed)
        * CASE WHEN other.failed & own_bit > 0 THEN 1 / other.n_failed
            WHEN own.failed & own_bit > 0 THEN -1 / own.n_failed ELSE 0 END) AS stake
    FROM shares AS own JOIN shares AS other USING (leaf_id) JOIN ranges USING (leaf_id)
    WHERE own.failed & other.failed = 0
    GROUP BY leaf_id, own.failed, term
), sums AS (
    SELECT form_id, term, sum(stake) AS total
    FROM failures JOIN stakes USING (leaf_id, failed) GROUP BY ALL
)
SELECT form_id AS application_id, term, if(abs(total) >= 1e-9, total, 0) AS attribution, (
    SELECT sum(leaf_value * if(node_path = '', 1, coalesce(share, 0)))
    FROM tree_nodes LEFT JOIN shares ON leaf_id = node_id AND failed = 0 WHERE is_leaf
) AS base_value
FROM term_values LEFT JOIN sums USING (form_id, term)
WHERE entry_no = -1 AND term IN (SELECT term FROM ranges)
