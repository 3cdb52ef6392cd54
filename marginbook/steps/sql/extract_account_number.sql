SELECT export_id, line_no, period_text AS account_no
FROM report_cells
WHERE year_text = 'Customer Number:' AND period_text IS NOT NULL
