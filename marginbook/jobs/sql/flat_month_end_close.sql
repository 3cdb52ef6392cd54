SELECT location, coalesce(sum(line_income) FILTER (NOT written), 0) AS income,
       count(*) FILTER (written) AS written_lines,
       coalesce(sum(line_income) FILTER (written), 0) AS written_income
FROM (
    SELECT location, line_income, false AS written FROM lenient_postings WHERE side = 'flat'
    UNION ALL
    SELECT location, line_income, true FROM flat_sales_ledger
)
GROUP BY location
