WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_members
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
       a.baskets AS count_a, b.baskets AS count_b,
       count(*) * (SELECT count(DISTINCT txn_no) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a
JOIN members b ON a.txn_no = b.txn_no AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
