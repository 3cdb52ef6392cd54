SELECT export_id, line_no, period_text AS product_name
FROM report_cells
WHERE year_text LIKE '___/%' AND period_text IS NOT NULL
