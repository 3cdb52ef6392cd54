WITH exports AS (
    SELECT export_id, strftime(max(exported_at), '%Y-%m') AS arrival FROM report_rows GROUP BY ALL
), entries AS (
    SELECT e.*, strftime(received_at, '%Y-%m') AS arrival
    FROM register_entries e JOIN usd_register USING (entry_no)
), updates AS (
    SELECT DISTINCT update_id, strftime(received_at, '%Y-%m') AS arrival FROM cost_updates
), closes(close_month) AS (
    SELECT arrival FROM exports UNION SELECT arrival FROM entries UNION SELECT arrival FROM updates
), seen_lines AS (
    SELECT DISTINCT close_month, d.* EXCLUDE (export_id, line_no, booked_cost_text)
    FROM readable_details d JOIN exports USING (export_id) JOIN closes ON arrival <= close_month
), seen_entries AS (
    SELECT close_month, invoice_no AS txn_no, usd_amount, currency
    FROM entries JOIN closes ON arrival <= close_month
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY close_month, invoice_no)
), seen_costs AS (
    SELECT close_month, product_id, arg_max(cost, update_id) AS confirmed
    FROM accepted_updates JOIN updates USING (update_id) JOIN closes ON arrival <= close_month
    GROUP BY ALL
), valued AS (
    SELECT close_month, coalesce(strftime(sale_date, '%Y-%m'), 'undated') AS sale_month, currency,
           CASE WHEN txn_no < 10000 THEN -sales_returns::DOUBLE / nullif(rate, 0)
                WHEN currency IS NULL THEN sales_amount::DOUBLE / nullif(rate, 0)
                ELSE sales_amount::DOUBLE * (usd_amount / 1.145e0)
                     / nullif(sum(sales_amount) OVER (PARTITION BY close_month, txn_no), 0)::DOUBLE
                END AS line_income,
           if(l.product_id LIKE 'LAB%', 0, coalesce(confirmed, cost)) AS charged,
           if(txn_no < 10000, 0, line_income - charged) AS profit
    FROM seen_lines l
    LEFT JOIN seen_entries USING (close_month, txn_no)
    LEFT JOIN seen_costs USING (close_month, product_id)
    LEFT JOIN scan_exchange_rates ON sale_date IS NOT DISTINCT FROM rate_date
    LEFT JOIN keep_last_per_product c ON l.product_id IS NOT DISTINCT FROM c.product_id
    QUALIFY quantity != 0
)
SELECT *, lag(income) OVER in_time AS previous_income,
       lag(gross_profit) OVER in_time AS previous_profit
FROM (
    SELECT close_month, sale_month, count(*) AS line_count, count(currency) AS usd_lines,
           coalesce(sum(line_income), 0) AS income, coalesce(sum(profit), 0) AS gross_profit
    FROM valued
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY sale_month ORDER BY close_month)
