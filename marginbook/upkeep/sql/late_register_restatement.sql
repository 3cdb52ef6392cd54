SELECT txn_no, strftime(sale_date, '%Y-%m') AS sale_month, received_at::DATE AS received_date,
       count(*) AS line_count, coalesce(sum(sales_amount / nullif(rate, 0)), 0) AS closed_income,
       coalesce(sum(line_income), 0) AS restated_income
FROM sales_ledger
JOIN keep_first_per_invoice k ON txn_no = invoice_no
JOIN usd_register u ON k.entry_no = u.entry_no
WHERE txn_no >= 10000 AND date_diff('month', sale_date, received_at::DATE) > 0
GROUP BY ALL
