SELECT txn_no, sale_date, product_id, line_income, charged_cost AS cost, margin AS gross_profit
FROM valued_lines
