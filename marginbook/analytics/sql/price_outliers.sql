SELECT *, sales_amount / quantity AS unit_price,
       median(sales_amount / quantity) OVER peers AS median_price, count(*) OVER peers AS peer_count
FROM priced_lines
WINDOW peers AS (PARTITION BY product_id, date_trunc('month', sale_date))
QUALIFY peer_count >= 5 AND (unit_price > 4 * median_price OR unit_price < median_price / 4)
