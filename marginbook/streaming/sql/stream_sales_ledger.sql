SELECT txn_no, currency, count(*) AS line_count, coalesce(sum(line_income), 0) AS income,
       coalesce(sum(real_gross_profit), 0) AS gross_profit, coalesce(sum(vat), 0) AS vat
FROM sales_ledger
GROUP BY txn_no, currency
