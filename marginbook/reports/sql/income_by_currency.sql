SELECT *, (row_number() OVER (ORDER BY round(income, 2) DESC, currency))::INTEGER AS rank_no
FROM (SELECT currency, coalesce(sum(line_income), 0) AS income FROM sales_ledger GROUP BY currency)
