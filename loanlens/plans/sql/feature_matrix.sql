SELECT * FROM matrix_cells
