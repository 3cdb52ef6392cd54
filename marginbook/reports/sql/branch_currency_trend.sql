WITH months AS (
    SELECT location, date_trunc('month', sale_date) AS month,
           coalesce(sum(line_income) FILTER (currency = 'USD'), 0) AS usd_income,
           coalesce(sum(line_income) FILTER (currency = 'RTGS'), 0) AS rtgs_income
    FROM sales_ledger
    WHERE location IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.location, strftime(m.month, '%Y-%m') AS sale_month, m.usd_income, m.rtgs_income,
       m.usd_income + m.rtgs_income AS income, p.usd_income + p.rtgs_income AS previous_income,
       if(previous_income > 0.005, income / previous_income, NULL) AS growth_factor
FROM months m
LEFT JOIN months p ON m.location = p.location AND m.month = p.month + INTERVAL 1 MONTH
