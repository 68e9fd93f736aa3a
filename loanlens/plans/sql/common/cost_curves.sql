SELECT model_name, step_no, threshold, sum(fn)::BIGINT AS false_negatives,
    sum(fp)::BIGINT AS false_positives, sum(10 * fn + fp)::BIGINT AS cost
FROM case_errors
GROUP BY ALL
