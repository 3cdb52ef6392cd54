WITH invoices AS (
    SELECT min(sale_date) AS day, sum(sales_amount)::DOUBLE * 1.145e0 / usd_amount AS implied
    FROM exact_report_lines
    JOIN keep_first_per_invoice ON txn_no = invoice_no
    WHERE txn_no >= 10000 AND usd_amount > 0
    GROUP BY txn_no, usd_amount
    HAVING sum(sales_amount) > 0 AND day IS NOT NULL
)
SELECT day AS sale_date, count(*) AS invoice_count, min(implied) AS lowest_rate,
       median(implied) AS median_rate, max(implied) AS highest_rate, usable_rate AS listed_rate,
       median_rate / usable_rate AS rate_ratio
FROM invoices
LEFT JOIN usable_rates ON day = rate_date
GROUP BY day, usable_rate
