WITH sales AS (
    SELECT txn_no, min(received_at) AS sale_received_at FROM typed_flat_rows GROUP BY txn_no
), entries AS (
    SELECT whole_number(invoice_text) AS txn_no, min(received_at) AS entry_received_at
    FROM usd_register
    GROUP BY ALL
)
SELECT *,
       CASE WHEN entry_received_at IS NULL THEN 'sale_only'
            WHEN sale_received_at IS NULL THEN 'entry_only'
            WHEN entry_received_at BETWEEN sale_received_at - INTERVAL 14 DAY
                                       AND sale_received_at + INTERVAL 14 DAY THEN 'matched'
            ELSE 'matched_late' END AS match_state
FROM sales
FULL JOIN entries USING (txn_no)
WHERE txn_no >= 10000
