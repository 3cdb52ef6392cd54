SELECT txn_no, sale_date, product_id, coalesce(currency, 'RTGS') AS currency FROM join_usd_invoices
