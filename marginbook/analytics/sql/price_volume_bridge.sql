WITH sold AS (
    SELECT product_id, date_trunc('month', sale_date) AS month, sum(quantity) AS units,
           sum(sales_amount) AS amount
    FROM priced_lines
    GROUP BY ALL
)
SELECT strftime(coalesce(c.month, p.month + INTERVAL 1 MONTH), '%Y-%m') AS sale_month,
       sum(p.amount) AS previous_sales, sum(c.amount) AS current_sales,
       coalesce(sum(c.amount) FILTER (p.amount IS NULL), 0) AS new_sales,
       coalesce(sum(p.amount) FILTER (c.amount IS NULL), 0) AS lost_sales,
       coalesce(sum(p.amount) FILTER (c.amount IS NOT NULL), 0) AS base_sales,
       coalesce(sum(c.amount / c.units * p.units), 0) AS repriced_sales,
       repriced_sales / nullif(base_sales, 0) AS price_factor,
       sum(c.amount) FILTER (p.amount IS NOT NULL) / repriced_sales AS volume_factor
FROM sold c
FULL JOIN sold p ON c.product_id = p.product_id AND c.month = p.month + INTERVAL 1 MONTH
GROUP BY sale_month
HAVING previous_sales IS NOT NULL AND current_sales IS NOT NULL
