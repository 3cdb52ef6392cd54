SELECT l.product_id, count(*) AS line_count, min(sale_date) AS first_sale_date,
       (SELECT arg_max(cost, update_id) FROM accepted_updates u WHERE u.product_id = l.product_id)
           AS confirmed_cost,
       NOT EXISTS (SELECT 1 FROM accepted_updates u WHERE u.product_id = l.product_id) AS still_open
FROM exact_flat_lines l
ANTI JOIN keep_last_per_product c ON l.product_id = c.product_id AND c.cost IS NOT NULL
WHERE l.product_id NOT LIKE 'LAB%'
GROUP BY l.product_id
