SELECT txn_no, sale_date, product_id, currency, usd_amount
FROM clean_report_lines
LEFT JOIN keep_first_per_invoice ON txn_no = invoice_no
