SELECT *, if(product_id LIKE 'LAB%', 0, cost) AS charged_cost FROM join_product_costs
