SELECT export_id, line_no, date_text AS account_name
FROM report_cells
WHERE year_text = 'Customer Number:' AND date_text IS NOT NULL
