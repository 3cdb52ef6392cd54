WITH cells AS (
    SELECT 'report_rows' AS table_name, column_name, cell
    FROM report_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        year_text, period_text, date_text, doc_type, txn_text, location_code, salesperson,
        quantity_text, amount_text, returns_text, booked_cost_text, percent_text))
    UNION ALL
    SELECT 'flat_sales', column_name, cell
    FROM flat_sales UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        txn_text, date_text, location_code, salesperson, quantity_text, amount_text, returns_text,
        account_no, product_id, product_name))
    UNION ALL
    SELECT 'usd_register', column_name, cell
    FROM usd_register UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        date_text, location_code, account_no, invoice_text, usd_text))
    UNION ALL
    SELECT 'exchange_rates', column_name, cell
    FROM exchange_rates UNPIVOT INCLUDE NULLS (cell FOR column_name IN (date_text, rate_text))
    UNION ALL
    SELECT 'product_costs', column_name, cell
    FROM product_costs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (product_id, cost_text))
), counted AS (
    SELECT table_name, column_name, present(cell) AS text, count(*) AS times
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, sum(times)::BIGINT AS row_count,
       coalesce(sum(times) FILTER (text IS NULL), 0)::BIGINT AS missing_count,
       coalesce(sum(times) FILTER (text LIKE ' %' OR text LIKE '% '), 0)::BIGINT AS padded_count,
       count(text) AS distinct_count, max(length(text))::INTEGER AS max_length,
       first(text ORDER BY times DESC, text) FILTER (text IS NOT NULL) AS top_value,
       coalesce(max(times) FILTER (text IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY table_name, column_name
