SELECT model_name, fn_cost, threshold, fn_cost * false_negatives + false_positives AS min_cost,
    false_negatives, false_positives
FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS fn_cost FROM cost_curves)
QUALIFY row_number() OVER (PARTITION BY model_name, fn_cost ORDER BY min_cost, step_no) = 1
