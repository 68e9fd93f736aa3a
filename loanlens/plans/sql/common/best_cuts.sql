SELECT * FROM cost_curves
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost, step_no) = 1
