WITH RECURSIVE occurrences(txn_no, products) AS (
    SELECT txn_no, [product_id] FROM basket_members
    UNION ALL
    SELECT o.txn_no, list_append(o.products, m.product_id)
    FROM occurrences o
    JOIN basket_members m ON o.txn_no = m.txn_no AND m.product_id > o.products[-1]
    QUALIFY count(*) OVER (PARTITION BY o.products, m.product_id)
        >= (SELECT greatest(5, ceil(count(DISTINCT txn_no) / 2000)) FROM basket_members)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS basket_count
FROM occurrences
WHERE len(products) > 1
GROUP BY products
