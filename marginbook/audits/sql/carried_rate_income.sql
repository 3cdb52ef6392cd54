SELECT sale_date, location, u.rate_date, usable_rate AS carried_rate, count(*) AS line_count,
       coalesce(sum(if(txn_no < 10000, -sales_returns, sales_amount)), 0) / usable_rate
           AS recovered_income
FROM (
    SELECT * FROM sales_ledger
    WHERE sale_date IS NOT NULL AND coalesce(rate, 0) = 0 AND (currency = 'RTGS' OR txn_no < 10000)
)
ASOF LEFT JOIN usable_rates u ON sale_date >= u.rate_date
GROUP BY sale_date, location, u.rate_date, usable_rate
