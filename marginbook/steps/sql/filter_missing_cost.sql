SELECT txn_no, sale_date, product_id, line_income FROM sales_ledger WHERE cost IS NULL
