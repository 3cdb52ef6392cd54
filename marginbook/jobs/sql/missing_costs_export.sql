SELECT product_id, count(*) AS line_count
FROM sales_ledger
WHERE cost IS NULL AND product_id IS NOT NULL
GROUP BY product_id
