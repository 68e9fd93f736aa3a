SELECT application_id, (class IS NOT DISTINCT FROM 'bad')::INT AS outcome
FROM loan_outcomes
QUALIFY row_number() OVER (
    PARTITION BY application_id ORDER BY reported_at DESC, report_id DESC) = 1
