SELECT grouping(sale_month, location, category, currency)::INTEGER AS level_no,
       sale_month, location, category, currency, count(*) AS line_count,
       count(DISTINCT txn_no) AS document_count, coalesce(sum(line_income), 0) AS income,
       coalesce(sum(real_gross_profit), 0) AS gross_profit
FROM (
    SELECT *, strftime(sale_date, '%Y-%m') AS sale_month, substr(product_id, 1, 3) AS category
    FROM sales_ledger
)
GROUP BY CUBE (sale_month, location, category, currency)
HAVING count(*) > 0
