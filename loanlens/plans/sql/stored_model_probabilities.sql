WITH RECURSIVE walks AS (
    SELECT application_id, unnest(ARRAY(SELECT DISTINCT tree_no FROM tree_nodes)) AS tree_no,
        '' AS node_path
    FROM distinct_applications
    UNION ALL
    SELECT application_id, tree_no, node_path || if(value <= threshold, 'L', 'R')
    FROM walks JOIN tree_nodes AS node USING (tree_no, node_path)
    JOIN term_values AS given
        ON form_id = application_id AND entry_no = -1 AND given.term = node.term
    WHERE NOT is_leaf
)
SELECT application_id, p AS linear_probability, prediction AS linear_prediction, tree_probability,
    (tree_probability >= 0.35)::INT AS tree_prediction
FROM decided_forms JOIN (
    SELECT application_id, 1 / (1 + exp(-sum(leaf_value))) AS tree_probability
    FROM walks JOIN tree_nodes USING (tree_no, node_path) WHERE is_leaf GROUP BY application_id
) USING (application_id)
