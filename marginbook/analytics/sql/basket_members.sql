-- The distinct products sold on each invoice.
SELECT DISTINCT txn_no, product_id
FROM exact_flat_lines
WHERE txn_no >= 10000 AND product_id IS NOT NULL AND quantity > 0
