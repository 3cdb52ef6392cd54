SELECT product_id, l.cost AS old_cost, m.cost AS new_cost, count(*) AS line_count,
       coalesce(sum(real_gross_profit), 0) AS old_profit,
       coalesce(sum(if(txn_no < 10000, 0, line_income - m.cost)), 0) AS new_profit
FROM sales_ledger l
JOIN cost_master_upsert m USING (product_id)
WHERE product_id NOT LIKE 'LAB%' AND l.cost IS DISTINCT FROM m.cost
GROUP BY product_id, l.cost, m.cost
