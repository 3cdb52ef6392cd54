WITH invoices AS (
    SELECT txn_no, usd_amount / 1.145e0 AS net_usd, invoice_total = 0 AS zero_total,
           count(*) FILTER (coalesce(quantity, 0) = 0) AS dropped_lines
    FROM enrich_sale_lines
    WHERE txn_no >= 10000 AND usd_amount IS NOT NULL
    GROUP BY ALL
), posted AS (
    SELECT txn_no, sum(line_income) AS amount FROM sales_ledger GROUP BY txn_no
)
SELECT txn_no, net_usd, coalesce(amount, 0) AS posted_income,
       net_usd - posted_income AS lost_income, dropped_lines, zero_total
FROM invoices
LEFT JOIN posted USING (txn_no)
WHERE abs(lost_income) > 0.005
