SELECT location, count(*) FILTER (banded) AS report_lines,
       count(*) FILTER (NOT banded) AS flat_lines,
       coalesce(sum(line_income) FILTER (banded), 0) AS report_income,
       coalesce(sum(line_income) FILTER (NOT banded), 0) AS flat_income,
       coalesce(sum(profit) FILTER (banded), 0) AS report_profit,
       coalesce(sum(profit) FILTER (NOT banded), 0) AS flat_profit
FROM (
    SELECT location, line_income, real_gross_profit AS profit, true AS banded FROM sales_ledger
    UNION ALL
    SELECT location, line_income, gross_profit, false
    FROM (SELECT DISTINCT * FROM lenient_postings WHERE side = 'report')
)
GROUP BY location
