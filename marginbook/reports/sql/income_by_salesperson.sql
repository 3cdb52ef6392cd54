SELECT *, row_number() OVER (ORDER BY round(income, 2) DESC, salesperson) AS rank_no
FROM (
    SELECT salesperson, coalesce(sum(line_income), 0) AS income
    FROM sales_ledger
    WHERE salesperson IS NOT NULL
    GROUP BY salesperson
)
