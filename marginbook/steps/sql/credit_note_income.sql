SELECT txn_no, sale_date, product_id, sales_returns, rate, line_income FROM valued_lines
