SELECT account_no, sale_date, txn_no, row_number() OVER statement AS entry_no,
       debit::DOUBLE AS billed, credit::DOUBLE AS credited,
       (sum(debit - credit) OVER statement)::DOUBLE AS running_total,
       (sale_date - lag(sale_date) OVER statement)::INTEGER AS days_since_previous
FROM (
    SELECT account_no, sale_date, txn_no, coalesce(sum(sales_amount), 0) AS debit,
           coalesce(sum(sales_returns), 0) AS credit
    FROM exact_report_lines
    WHERE account_no IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
WINDOW statement AS (PARTITION BY account_no ORDER BY sale_date, txn_no)
