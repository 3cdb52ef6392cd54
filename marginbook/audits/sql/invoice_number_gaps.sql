WITH used AS (
    SELECT DISTINCT document_number(txn_text) AS number
    FROM (SELECT txn_text FROM report_rows UNION SELECT txn_text FROM flat_sales)
    WHERE txn_text LIKE 'IN%' AND number >= 10000
)
SELECT number + 1 AS gap_start, lead(number) OVER (ORDER BY number) - 1 AS gap_end,
       gap_end - number AS missing_count
FROM used
QUALIFY missing_count > 0
