SELECT txn_no, sale_date, product_id, quantity FROM clean_report_lines WHERE quantity != 0
