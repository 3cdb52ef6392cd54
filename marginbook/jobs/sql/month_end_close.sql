SELECT if(grouping(month) = 1, 'total', month) AS sale_month, count(*) AS line_count,
       coalesce(sum(line_income), 0) AS income,
       coalesce(sum(real_gross_profit), 0) AS gross_profit,
       count(*) - count(line_income) AS lines_without_income,
       count(*) - count(cost) AS lines_without_cost
FROM (SELECT *, coalesce(strftime(sale_date, '%Y-%m'), 'undated') AS month FROM sales_ledger)
GROUP BY ROLLUP (month)
