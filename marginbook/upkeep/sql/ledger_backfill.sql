SELECT coalesce(strftime(sale_date, '%Y-%m'), 'undated') AS sale_month, currency,
       count(*) AS line_count, count(DISTINCT txn_no) AS document_count,
       coalesce(sum(line_income), 0) AS income, coalesce(sum(real_gross_profit), 0) AS gross_profit
FROM sales_ledger
GROUP BY ALL
