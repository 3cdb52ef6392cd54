-- What the star schema says of each member, apart from the key that a load happens to give it.
WITH mentions AS (
    SELECT unnest(['customer', 'product', 'location', 'salesperson', 'day']) AS dimension,
           unnest([account_no, product_id, location, salesperson, sale_date::TEXT]) AS member_code,
           unnest([account_name, product_name]) AS name, sale_date, line_income, real_gross_profit
    FROM sales_ledger
)
SELECT dimension, member_code,
       first(name ORDER BY sale_date DESC NULLS LAST, name)
           FILTER (name IS NOT NULL AND member_code IS NOT NULL) AS member_name,
       count(*) AS line_count, coalesce(sum(line_income), 0) AS income,
       coalesce(sum(real_gross_profit), 0) AS gross_profit
FROM mentions
GROUP BY dimension, member_code
