SELECT *, (row_number() OVER (ORDER BY round(income, 2) DESC, location))::INTEGER AS rank_no
FROM (
    SELECT location, coalesce(sum(line_income), 0) AS income, count(*) AS line_count
    FROM sales_ledger
    WHERE location IS NOT NULL
    GROUP BY location
)
