SELECT * EXCLUDE (received_at) FROM flat_cells
EXCEPT ALL
SELECT DISTINCT * EXCLUDE (received_at) FROM flat_cells
