-- The dated flat lines of a known product that have a unit price.
SELECT * FROM clean_flat_lines
WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0 AND sales_amount > 0
