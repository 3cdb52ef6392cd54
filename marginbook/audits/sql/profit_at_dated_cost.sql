SELECT strftime(sale_date, '%Y-%m') AS sale_month, location, count(*) AS line_count,
       count(*) - count(dated_cost) AS uncosted_lines,
       coalesce(sum(real_gross_profit), 0) AS ledger_profit,
       coalesce(sum(line_income - dated_cost), 0) AS dated_profit,
       coalesce(sum(line_income - dated_cost * quantity), 0) AS dated_unit_profit
FROM (
    SELECT l.*, if(l.product_id LIKE 'LAB%', 0, h.cost) AS dated_cost
    FROM sales_ledger l
    LEFT JOIN cost_history h
      ON l.product_id = h.product_id AND sale_date >= coalesce(valid_from, DATE '1900-01-01')
     AND sale_date < coalesce(valid_to, DATE '2100-01-01')
    WHERE txn_no >= 10000 AND sale_date IS NOT NULL
)
GROUP BY ALL
