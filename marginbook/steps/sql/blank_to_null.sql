SELECT * FROM report_cells
