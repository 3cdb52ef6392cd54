-- Every report row with the customer and product last printed at or above it.
SELECT *,
       last_value(if(year_text = 'Customer Number:', period_text, NULL) IGNORE NULLS)
           OVER above AS account_no,
       last_value(if(year_text = 'Customer Number:', date_text, NULL) IGNORE NULLS)
           OVER above AS account_name,
       last_value(if(substr(year_text, 4, 1) = '/', year_text, NULL) IGNORE NULLS)
           OVER above AS product_id,
       last_value(if(substr(year_text, 4, 1) = '/', period_text, NULL) IGNORE NULLS)
           OVER above AS product_name
FROM report_cells
WINDOW above AS (PARTITION BY export_id ORDER BY line_no)
