WITH starts AS (
    SELECT product_id, NULL::DATE AS valid_from, cost
    FROM keep_last_per_product
    WHERE product_id IS NOT NULL AND cost IS NOT NULL
    UNION ALL
    SELECT product_id, valid_from, arg_max(cost, update_id)
    FROM accepted_updates
    WHERE valid_from IS NOT NULL
    GROUP BY product_id, valid_from
), changes AS (
    SELECT * FROM starts
    QUALIFY cost IS DISTINCT FROM
        lag(cost) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER in_time)::INTEGER AS version_no, cost, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
