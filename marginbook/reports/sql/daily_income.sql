SELECT sale_date, strftime(sale_date, '%d') AS day_label, coalesce(sum(line_income), 0) AS income
FROM sales_ledger
WHERE sale_date IS NOT NULL
GROUP BY sale_date
