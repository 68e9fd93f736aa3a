SELECT loan_id, slot, slot_value FROM matrix_cells WHERE slot_value != 0
