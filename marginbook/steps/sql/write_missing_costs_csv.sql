SELECT product_id, count(*) AS line_count
FROM flat_sales_ledger
WHERE cost IS NULL
GROUP BY product_id
