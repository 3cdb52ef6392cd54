-- The flat lines and, as a side of their own, the report lines, valued by the lenient rules
-- before identical rows collapse.
WITH lines AS (
    SELECT 'flat' AS side, * FROM exact_flat_lines
    UNION ALL BY NAME
    SELECT 'report' AS side, * FROM exact_report_lines
), entries AS (
    SELECT DISTINCT whole_number(invoice_text) AS invoice_no, present(usd_text) AS usd_text,
           'USD' AS currency
    FROM usd_register
), rates AS (
    SELECT DISTINCT loose_date(date_text) AS rate_date, plain_number(rate_text)::DOUBLE AS rate
    FROM exchange_rates
), costs AS (
    SELECT DISTINCT product_id, cost FROM cost_entries
), joined AS (
    SELECT l.*, coalesce(e.currency, 'RTGS') AS currency,
           plain_number(e.usd_text)::DOUBLE AS usd_amount, r.rate,
           if(l.product_id LIKE 'LAB%', 0, c.cost) AS cost,
           if(count(sales_amount) OVER document = count(*) OVER document,
              sum(sales_amount) OVER document, NULL)::DOUBLE AS invoice_total
    FROM lines l
    LEFT JOIN entries e ON l.txn_no IS NOT DISTINCT FROM e.invoice_no
    LEFT JOIN rates r ON l.sale_date IS NOT DISTINCT FROM r.rate_date
    LEFT JOIN costs c ON l.product_id IS NOT DISTINCT FROM c.product_id
    WINDOW document AS (PARTITION BY side, txn_no)
)
SELECT * REPLACE (quantity::DOUBLE AS quantity, sales_amount::DOUBLE AS sales_amount,
                  sales_returns::DOUBLE AS sales_returns),
       if(currency = 'USD', usd_amount / 1.145e0, sales_amount::DOUBLE / nullif(rate, 0)) AS income,
       if(currency = 'USD', sales_amount::DOUBLE / nullif(invoice_total, 0) * income, income)
           AS line_income,
       line_income - cost AS gross_profit
FROM joined
