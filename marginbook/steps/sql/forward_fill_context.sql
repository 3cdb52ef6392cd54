SELECT export_id, line_no, year_text, account_no, account_name, product_id, product_name
FROM rows_in_context
