SELECT date_text, loose_date(date_text) AS sale_date, count(*) AS row_count
FROM flat_cells
GROUP BY date_text
