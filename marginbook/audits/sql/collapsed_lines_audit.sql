SELECT * REPLACE (quantity::DOUBLE AS quantity, sales_amount::DOUBLE AS sales_amount,
                  sales_returns::DOUBLE AS sales_returns),
       sales_amount::DOUBLE * (copies - 1) AS dropped_amount
FROM (
    SELECT * EXCLUDE (export_id, line_no, booked_cost_text), count(*) AS copies,
           count(DISTINCT export_id) AS export_count
    FROM readable_details
    GROUP BY ALL
)
WHERE copies > 1
