SELECT *,
       CASE WHEN invoice_lines > 0 AND note_lines > 0 THEN 'shared'
            WHEN invoice_lines > 0 AND txn_no < 10000 THEN 'short_invoice'
            WHEN note_lines > 0 AND txn_no >= 10000 THEN 'long_note' END AS problem
FROM (
    SELECT txn_no, count(*) FILTER (txn_text LIKE 'IN%') AS invoice_lines,
           count(*) FILTER (txn_text NOT LIKE 'IN%') AS note_lines
    FROM typed_details
    WHERE txn_no IS NOT NULL
    GROUP BY txn_no
)
WHERE problem IS NOT NULL
