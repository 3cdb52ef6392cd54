WITH invoices AS (
    SELECT txn_no, account_no, min(sale_date) AS invoice_date,
           list_sort(list(DISTINCT {'id': product_id, 'units': quantity, 'amount': sales_amount}))
               AS content
    FROM exact_flat_lines
    WHERE txn_no >= 10000 AND account_no IS NOT NULL
    GROUP BY txn_no, account_no
    HAVING invoice_date IS NOT NULL
)
SELECT txn_no, account_no, invoice_date, lag(txn_no) OVER alike AS earlier_txn_no,
       (invoice_date - lag(invoice_date) OVER alike)::INTEGER AS days_apart,
       len(content) AS content_size
FROM invoices
WINDOW alike AS (PARTITION BY account_no, content ORDER BY invoice_date, txn_no)
QUALIFY days_apart <= 7
