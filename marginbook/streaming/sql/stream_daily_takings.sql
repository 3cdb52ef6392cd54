SELECT sale_date, location, count(*) FILTER (NOT late) AS line_count,
       coalesce(sum(sales_amount) FILTER (NOT late), 0)::DOUBLE AS local_amount,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(sales_amount) FILTER (late), 0)::DOUBLE AS late_amount,
       local_amount / usable_rate AS usd_value
FROM (SELECT *, first_received_at::DATE - sale_date > 7 AS late FROM first_arrivals)
LEFT JOIN usable_rates ON sale_date = rate_date
WHERE sale_date IS NOT NULL
GROUP BY sale_date, location, usable_rate
