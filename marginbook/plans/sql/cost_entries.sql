-- Every entry of the cost master, typed.
SELECT present(product_id) AS product_id, entry_no, plain_number(cost_text)::DOUBLE AS cost
FROM product_costs
