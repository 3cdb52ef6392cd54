SELECT * FROM report_cells WHERE year_text IS DISTINCT FROM 'Customer Total:'
