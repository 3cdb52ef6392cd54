SELECT txn_no, sale_date, product_id, rate
FROM clean_report_lines
LEFT JOIN scan_exchange_rates ON sale_date IS NOT DISTINCT FROM rate_date
