SELECT *, (row_number() OVER (ORDER BY round(gross_profit, 2) DESC, location))::INTEGER AS rank_no
FROM (
    SELECT location, coalesce(sum(real_gross_profit), 0) AS gross_profit
    FROM sales_ledger
    WHERE location IS NOT NULL
    GROUP BY location
)
