SELECT txn_no, sale_date, product_id, currency, usd_amount, sales_amount, rate, income
FROM valued_lines
