SELECT txn_no, sale_date, product_id, currency, sales_amount, income, allocated_income
FROM valued_lines
