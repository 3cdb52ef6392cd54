SELECT * FROM report_cells WHERE year_text = '2020'
