SELECT location, sale_month,
       (row_number() OVER (PARTITION BY location, sale_month
                           ORDER BY round(gross_profit, 2) DESC, product_id))::INTEGER AS rank_no,
       product_id, gross_profit, line_count
FROM (
    SELECT location, strftime(sale_date, '%Y-%m') AS sale_month, product_id,
           sum(real_gross_profit) AS gross_profit, count(*) AS line_count
    FROM sales_ledger
    WHERE location IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL
      AND real_gross_profit IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_no <= 10
