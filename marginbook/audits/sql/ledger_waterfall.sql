WITH steps(step_no, step, row_count, amount) AS (
    SELECT 1, 'printed', count(*), sum(printed_number(amount_text))
    FROM report_cells
    WHERE regexp_full_match(year_text, '[0-9]{4}')
    UNION ALL
    SELECT 2, 'in_year', count(*), sum(sales_amount) FROM typed_details
    UNION ALL
    SELECT 3, 'readable', count(*), sum(sales_amount) FROM readable_details
    UNION ALL
    SELECT 4, 'distinct', count(*), sum(sales_amount) FROM exact_report_lines
    UNION ALL
    SELECT 5, 'once_per_rate', count(*), sum(sales_amount::VARCHAR::DECIMAL(18, 6))
    FROM enrich_sale_lines
    UNION ALL
    SELECT 6, 'with_quantity', count(*), sum(sales_amount::VARCHAR::DECIMAL(18, 6))
    FROM sales_ledger
)
SELECT step_no, step, row_count, coalesce(amount, 0)::DOUBLE AS local_amount,
       row_count - lag(row_count) OVER in_order AS row_change,
       (coalesce(amount, 0) - lag(coalesce(amount, 0)) OVER in_order)::DOUBLE AS amount_change
FROM steps
WINDOW in_order AS (ORDER BY step_no)
