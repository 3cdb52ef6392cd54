SELECT coalesce(sum(line_income), 0) AS income FROM sales_ledger
