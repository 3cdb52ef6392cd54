SELECT txn_no, sale_date, l.product_id, cost
FROM clean_report_lines l
LEFT JOIN keep_last_per_product c ON l.product_id IS NOT DISTINCT FROM c.product_id
