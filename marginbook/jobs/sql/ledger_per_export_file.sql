WITH details AS (
    SELECT file_id, document_number(txn_text) AS txn_no, strict_date(date_text) AS sale_date,
           if(location_code = '118ENT', 'RET118', location_code) AS location, salesperson,
           printed_number(quantity_text) AS quantity, printed_number(amount_text) AS amount,
           printed_number(returns_text) AS returned,
           last_value(if(year_text = 'Customer Number:', period_text, NULL) IGNORE NULLS)
               OVER above AS account_no,
           last_value(if(year_text = 'Customer Number:', date_text, NULL) IGNORE NULLS)
               OVER above AS account_name,
           last_value(if(substr(year_text, 4, 1) = '/', year_text, NULL) IGNORE NULLS)
               OVER above AS product_id,
           last_value(if(substr(year_text, 4, 1) = '/', period_text, NULL) IGNORE NULLS)
               OVER above AS product_name,
           txn_no IS NULL OR (sale_date IS NULL AND date_text IS NOT NULL)
               OR (quantity IS NULL AND quantity_text IS NOT NULL)
               OR (amount IS NULL AND amount_text IS NOT NULL)
               OR (returned IS NULL AND returns_text IS NOT NULL) AS rejected
    FROM scan_sales_report
    WINDOW above AS (PARTITION BY file_id ORDER BY record_no)
    QUALIFY year_text = '2020'
), valued AS (
    SELECT file_id, quantity,
           CASE WHEN txn_no < 10000 THEN -returned::DOUBLE / nullif(rate, 0)
                WHEN u.currency IS NULL THEN amount::DOUBLE / nullif(rate, 0)
                ELSE amount::DOUBLE * (usd_amount / 1.145e0)
                     / nullif(sum(amount) OVER (PARTITION BY file_id, txn_no), 0)::DOUBLE
                END AS line_income,
           if(txn_no < 10000, 0, line_income - if(l.product_id LIKE 'LAB%', 0, cost)) AS profit
    FROM (SELECT DISTINCT * FROM details WHERE NOT rejected) l
    LEFT JOIN keep_first_per_invoice u ON l.txn_no = u.invoice_no
    LEFT JOIN scan_exchange_rates r ON l.sale_date IS NOT DISTINCT FROM r.rate_date
    LEFT JOIN keep_last_per_product c ON l.product_id IS NOT DISTINCT FROM c.product_id
)
SELECT f.file_id,
       (SELECT count(*) FROM details d WHERE d.file_id = f.file_id AND rejected) AS rejected_lines,
       count(v.file_id) AS line_count, coalesce(sum(line_income), 0) AS income,
       coalesce(sum(profit), 0) AS gross_profit
FROM delivered_files f
LEFT JOIN valued v ON f.file_id = v.file_id AND v.quantity != 0
WHERE layout = 'report'
GROUP BY f.file_id
