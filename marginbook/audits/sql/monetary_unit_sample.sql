WITH invoices AS (
    SELECT txn_no, round(sum(sales_amount) * 100)::BIGINT AS amount_cents
    FROM exact_report_lines
    WHERE txn_no >= 10000
    GROUP BY txn_no
    HAVING amount_cents > 0
), cumulated AS (
    SELECT *, (sum(amount_cents) OVER (ORDER BY txn_no))::BIGINT AS cumulative_cents FROM invoices
), points AS (
    SELECT unnest(generate_series(1, cents, (cents + 499) // 500)) AS point
    FROM (SELECT sum(amount_cents)::BIGINT AS cents FROM invoices)
)
SELECT txn_no, amount_cents, cumulative_cents, count(*) AS hits
FROM cumulated
JOIN points ON point > cumulative_cents - amount_cents AND point <= cumulative_cents
GROUP BY ALL
