SELECT * FROM imputed_cells
