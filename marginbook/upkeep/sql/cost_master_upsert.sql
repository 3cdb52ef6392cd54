SELECT product_id, m.cost AS old_cost, coalesce(u.cost, m.cost) AS cost, u.update_id,
       CASE WHEN m.entry_no IS NULL THEN 'inserted'
            WHEN coalesce(u.cost, m.cost) IS DISTINCT FROM m.cost THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT * FROM keep_last_per_product WHERE product_id IS NOT NULL) m
FULL JOIN (
    SELECT * FROM accepted_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id)
) u USING (product_id)
