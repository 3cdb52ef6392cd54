WITH days AS (
    SELECT day AS rate_date,
           (SELECT count(*) FROM scan_exchange_rates r WHERE r.rate_date = day) AS rate_count,
           (SELECT u.usable_rate FROM usable_rates u WHERE u.rate_date = day) AS usable_rate,
           (SELECT arg_max(u.usable_rate, u.rate_date) FROM usable_rates u WHERE u.rate_date < day)
               AS previous_rate
    FROM (SELECT DATE '2020-01-01' + unnest(range(366))::INTEGER AS day)
)
SELECT d.*,
       CASE WHEN rate_count = 0 THEN 'absent'
            WHEN rate_count > 1 THEN 'conflict'
            WHEN usable_rate IS NULL THEN 'unusable'
            WHEN usable_rate > 2 * previous_rate OR usable_rate < previous_rate / 2 THEN 'jump'
            ELSE 'ok' END AS finding,
       count(txn_no) AS line_count, coalesce(sum(sales_amount), 0)::DOUBLE AS local_amount
FROM days d
LEFT JOIN exact_report_lines ON sale_date = rate_date
GROUP BY ALL
