WITH headed AS (
    SELECT export_id, line_no,
           max(line_no) FILTER (year_text = 'Customer Number:' AND period_text IS NOT NULL)
               OVER above AS account_line_no,
           max(line_no) FILTER (substr(year_text, 4, 1) = '/') OVER above AS product_line_no
    FROM report_cells
    WINDOW above AS (PARTITION BY export_id ORDER BY line_no)
), firsts AS (
    SELECT export_id, line_no,
           [txn_no::TEXT, sale_date::TEXT, location, salesperson, quantity::DOUBLE::TEXT,
            sales_amount::DOUBLE::TEXT, sales_returns::DOUBLE::TEXT, account_no, account_name,
            product_id, product_name] AS content
    FROM readable_details
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY export_id, line_no) = 1
), rate_entries AS (
    SELECT strict_date(date_text) AS rate_date, plain_number(rate_text)::DOUBLE AS rate,
           min(entry_no) AS entry_no
    FROM exchange_rates
    WHERE present(date_text) IS NULL OR rate_date IS NOT NULL
    GROUP BY ALL
)
SELECT export_id, line_no, txn_no, account_line_no, product_line_no,
       u.entry_no AS register_entry_no, r.entry_no AS rate_entry_no,
       if(l.product_id LIKE 'LAB%', NULL, c.entry_no) AS cost_entry_no, line_income,
       real_gross_profit
FROM sales_ledger l
JOIN firsts ON content = [txn_no::TEXT, sale_date::TEXT, location, salesperson, quantity::TEXT,
                          sales_amount::TEXT, sales_returns::TEXT, account_no, account_name,
                          l.product_id, product_name]
JOIN headed USING (export_id, line_no)
LEFT JOIN keep_first_per_invoice u ON txn_no = invoice_no
LEFT JOIN rate_entries r
    ON sale_date IS NOT DISTINCT FROM rate_date AND l.rate IS NOT DISTINCT FROM r.rate
LEFT JOIN keep_last_per_product c ON l.product_id IS NOT DISTINCT FROM c.product_id
