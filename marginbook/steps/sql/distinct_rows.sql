SELECT DISTINCT * EXCLUDE (received_at) FROM flat_cells
