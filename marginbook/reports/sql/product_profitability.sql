WITH names AS (
    SELECT product_id, product_name
    FROM sales_ledger
    WHERE product_name IS NOT NULL
    GROUP BY product_id, product_name
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_name) = 1
)
SELECT l.product_id, any_value(n.product_name) AS product_name,
       coalesce(sum(quantity) FILTER (txn_no >= 10000), 0) AS units_sold,
       coalesce(sum(line_income) FILTER (txn_no >= 10000), 0) AS sales_income,
       0 - coalesce(sum(line_income) FILTER (txn_no < 10000), 0) AS returned_income,
       coalesce(sum(real_gross_profit), 0) AS gross_profit,
       if(sales_income > 0.005, returned_income / sales_income, NULL) AS return_share,
       count(DISTINCT account_no) FILTER (txn_no >= 10000) AS customer_count
FROM sales_ledger l
LEFT JOIN names n ON l.product_id = n.product_id
WHERE l.product_id IS NOT NULL
GROUP BY l.product_id
