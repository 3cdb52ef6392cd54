WITH takings AS (
    SELECT sale_date, last_day(sale_date) AS month_end, location,
           coalesce(if(txn_no < 10000, -sales_returns, sales_amount), 0)::DOUBLE AS taken
    FROM exact_report_lines
    ANTI JOIN keep_first_per_invoice ON txn_no = invoice_no
    WHERE quantity != 0
)
SELECT coalesce(strftime(sale_date, '%Y-%m'), 'undated') AS sale_month, location,
       sum(taken) AS local_takings, coalesce(sum(taken / s.usable_rate), 0) AS usd_at_sale,
       coalesce(sum(taken / c.usable_rate) FILTER (s.usable_rate > 0), 0) AS usd_at_month_end,
       usd_at_sale - usd_at_month_end AS usd_lost,
       count(*) FILTER (s.usable_rate IS NULL) AS unvalued_lines,
       coalesce(sum(taken) FILTER (s.usable_rate IS NULL), 0) AS unvalued_takings
FROM takings
ASOF LEFT JOIN usable_rates s ON sale_date >= s.rate_date
ASOF LEFT JOIN usable_rates c ON month_end >= c.rate_date
GROUP BY sale_month, location
