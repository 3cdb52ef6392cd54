-- The readable lines of the delivered files, with exact numbers; repeats are still there.
WITH details AS (
    SELECT *, document_number(txn_text) AS txn_no, strict_date(date_text) AS sale_date,
           if(location_code = '118ENT', 'RET118', location_code) AS location,
           printed_number(quantity_text) AS quantity, printed_number(amount_text) AS sales_amount,
           printed_number(returns_text) AS sales_returns,
           last_value(if(year_text = 'Customer Number:', period_text, NULL) IGNORE NULLS)
               OVER above AS account_no,
           last_value(if(year_text = 'Customer Number:', date_text, NULL) IGNORE NULLS)
               OVER above AS account_name,
           last_value(if(substr(year_text, 4, 1) = '/', year_text, NULL) IGNORE NULLS)
               OVER above AS product_id,
           last_value(if(substr(year_text, 4, 1) = '/', period_text, NULL) IGNORE NULLS)
               OVER above AS product_name
    FROM scan_sales_report
    WINDOW above AS (PARTITION BY file_id ORDER BY record_no)
)
SELECT file_id, record_no, txn_no, sale_date, location, salesperson, quantity, sales_amount,
       sales_returns, account_no, account_name, product_id, product_name
FROM details
WHERE year_text = '2020' AND txn_no IS NOT NULL
  AND (sale_date IS NULL) = (date_text IS NULL) AND (quantity IS NULL) = (quantity_text IS NULL)
  AND (sales_amount IS NULL) = (amount_text IS NULL)
  AND (sales_returns IS NULL) = (returns_text IS NULL)
UNION ALL BY NAME
SELECT * REPLACE (quantity::DECIMAL(19, 6) AS quantity, sales_amount::DECIMAL(19, 6) AS sales_amount,
                  sales_returns::DECIMAL(19, 6) AS sales_returns)
FROM scan_flat_sales
