WITH all_lines AS (
    SELECT * EXCLUDE (origin) FROM exact_history
    UNION BY NAME
    SELECT * EXCLUDE (file_id, record_no, account_name) FROM delivered_lines
), numbers(invoice_no) AS (
    SELECT txn_no FROM all_lines
    UNION SELECT document_number(txn_text) FROM report_cells
    UNION SELECT document_number(txn_text) FROM scan_sales_report
), invoices AS (
    SELECT txn_no, account_no, day, 1.145e0 * amount::DOUBLE / usable_rate AS expected_usd
    FROM (
        SELECT txn_no, account_no, min(sale_date) AS day, sum(sales_amount) AS amount
        FROM all_lines
        WHERE txn_no >= 10000
        GROUP BY ALL
    )
    JOIN usable_rates ON day = rate_date
)
SELECT e.invoice_no, e.usd_amount, txn_no AS matched_txn_no, day AS matched_date, expected_usd,
       if(txn_no IS NULL, NULL, r.invoice_no IS NOT NULL) AS already_registered
FROM keep_first_per_invoice e
ANTI JOIN numbers USING (invoice_no)
LEFT JOIN invoices ON account_no = e.usd_account_no AND abs(day - e.usd_date) <= 3
    AND expected_usd > 0 AND abs(e.usd_amount - expected_usd) <= expected_usd / 5
LEFT JOIN keep_first_per_invoice r ON txn_no = r.invoice_no
WHERE e.invoice_no IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY e.invoice_no ORDER BY abs(e.usd_amount - expected_usd), txn_no) = 1
