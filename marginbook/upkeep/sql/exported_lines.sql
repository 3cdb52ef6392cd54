-- The clean lines of each export, with the age of their version of the document: 1 is the latest.
SELECT * REPLACE (quantity::DOUBLE AS quantity, sales_amount::DOUBLE AS sales_amount,
                  sales_returns::DOUBLE AS sales_returns),
       dense_rank() OVER (PARTITION BY txn_no, account_no ORDER BY export_id DESC) AS age
FROM (SELECT DISTINCT * EXCLUDE (line_no, booked_cost_text) FROM readable_details)
