SELECT * FROM cost_curves
