-- The cost updates that name a product and a readable cost.
SELECT *
FROM (
    SELECT DISTINCT update_id, present(product_id) AS product_id,
           plain_number(cost_text)::DOUBLE AS cost, strict_date(date_text) AS valid_from
    FROM cost_updates
)
WHERE product_id IS NOT NULL AND cost IS NOT NULL
