SELECT l.* REPLACE (quantity::DOUBLE AS quantity, sales_amount::DOUBLE AS sales_amount,
                    sales_returns::DOUBLE AS sales_returns),
       coalesce(u.currency, 'RTGS') AS currency, u.usd_amount, r.rate, c.cost,
       coalesce(sum(l.sales_amount) OVER (PARTITION BY l.txn_no), 0)::DOUBLE AS invoice_total
FROM exact_report_lines l
LEFT JOIN keep_first_per_invoice u ON l.txn_no = u.invoice_no
LEFT JOIN scan_exchange_rates r ON l.sale_date IS NOT DISTINCT FROM r.rate_date
LEFT JOIN keep_last_per_product c ON l.product_id IS NOT DISTINCT FROM c.product_id
