SELECT export_id, line_no, year_text AS product_id FROM report_cells WHERE year_text LIKE '___/%'
