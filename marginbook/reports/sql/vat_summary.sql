SELECT strftime(sale_date, '%Y-%m') AS sale_month, location, currency,
       coalesce(sum(if(currency = 'USD', line_income, sales_amount)), 0) AS taxable,
       coalesce(sum(l.vat), 0) AS vat, count(*) AS line_count,
       count(*) - count(l.vat) AS lines_without_vat
FROM sales_ledger l
GROUP BY ALL
