SELECT currency, if(currency = 'USD', 1, 2) AS level_no, count(*) AS line_count
FROM sales_ledger
GROUP BY currency
