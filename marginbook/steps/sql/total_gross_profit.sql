SELECT coalesce(sum(real_gross_profit), 0) AS gross_profit FROM sales_ledger
