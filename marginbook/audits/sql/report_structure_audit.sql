WITH kinds AS (
    SELECT export_id, line_no, year_text,
           CASE WHEN year_text = 'Customer Number:' THEN 'customer'
                WHEN substr(year_text, 4, 1) = '/' THEN 'product'
                WHEN regexp_full_match(year_text, '[0-9]{4}') THEN 'detail'
                WHEN year_text = 'Customer Total:' THEN 'subtotal'
                ELSE 'other' END AS kind
    FROM report_cells
), placed AS (
    SELECT *, max(line_no) FILTER (kind = 'customer') OVER above AS customer_at,
           max(line_no) FILTER (kind = 'product') OVER above AS product_at
    FROM kinds
    WINDOW above AS (PARTITION BY export_id ORDER BY line_no)
)
SELECT export_id, count(*) AS row_count, count(*) FILTER (kind = 'customer') AS customer_headers,
       count(*) FILTER (kind = 'product') AS product_headers,
       count(*) FILTER (kind = 'detail') AS details,
       count(*) FILTER (kind = 'subtotal') AS subtotals,
       count(*) FILTER (kind = 'other') AS other_rows,
       count(*) FILTER (kind = 'detail' AND year_text != '2020') AS other_year_details,
       count(*) FILTER (kind = 'detail' AND customer_at IS NULL) AS without_customer,
       count(*) FILTER (kind = 'detail' AND product_at IS NULL) AS without_product,
       count(*) FILTER (kind = 'detail' AND customer_at > product_at) AS inherited_product
FROM placed
GROUP BY export_id
