SELECT salesperson, product_id, count(*) AS line_count,
       count(*) FILTER (gap > 0.005) AS below_cost_lines,
       sum(gap) FILTER (gap > 0.005) AS shortfall, max(gap) AS worst_shortfall
FROM (SELECT *, cost * quantity - line_income AS gap FROM sales_ledger)
WHERE txn_no >= 10000 AND quantity > 0 AND cost > 0 AND line_income IS NOT NULL
GROUP BY salesperson, product_id
HAVING below_cost_lines > 0
