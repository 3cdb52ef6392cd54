SELECT txn_no, sale_date, product_id, margin AS gross_profit,
       if(txn_no < 10000, 0, margin) AS real_gross_profit
FROM valued_lines
