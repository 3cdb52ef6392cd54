WITH first_printed AS (
    SELECT * EXCLUDE (export_id, line_no, booked_cost_text),
           first(printed_number(booked_cost_text) ORDER BY export_id, line_no)::DOUBLE AS booked
    FROM readable_details
    GROUP BY ALL
)
SELECT strftime(sale_date, '%Y-%m') AS sale_month, substr(product_id, 1, 3) AS category,
       count(*) AS line_count, sum(booked / usable_rate) AS booked_usd,
       sum(cost * quantity::DOUBLE) AS real_usd, booked_usd / real_usd AS cost_ratio
FROM first_printed
JOIN usable_rates ON sale_date = rate_date
JOIN keep_last_per_product USING (product_id)
WHERE txn_no >= 10000 AND product_id NOT LIKE 'LAB%' AND booked > 0 AND quantity > 0 AND cost > 0
GROUP BY sale_month, category
