WITH sold AS (
    SELECT location, sale_date, sum(line_income) AS amount
    FROM sales_ledger
    WHERE location IS NOT NULL AND year(sale_date) = 2020
    GROUP BY ALL
), calendar AS (
    SELECT location, DATE '2020-01-01' + unnest(range(366))::INTEGER AS sale_date
    FROM (SELECT DISTINCT location FROM sold)
), days AS (
    SELECT location, sale_date, coalesce(amount, 0) AS income
    FROM calendar
    LEFT JOIN sold USING (location, sale_date)
)
SELECT *,
       sum(income) OVER (PARTITION BY location ORDER BY sale_date ROWS 6 PRECEDING) AS income_7d,
       sum(income) OVER (PARTITION BY location ORDER BY sale_date ROWS 27 PRECEDING) AS income_28d,
       sum(income) OVER (PARTITION BY location, month(sale_date) ORDER BY sale_date)
           AS month_to_date
FROM days
