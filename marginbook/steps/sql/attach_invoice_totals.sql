SELECT txn_no, sale_date, product_id, sales_amount, invoice_total FROM enrich_sale_lines
