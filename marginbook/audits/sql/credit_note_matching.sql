WITH known AS (
    SELECT * FROM exact_report_lines
    WHERE account_no IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
), returned AS (
    SELECT txn_no, account_no, product_id, sale_date, sum(sales_returns)::DOUBLE AS returned_amount
    FROM known
    WHERE txn_no < 10000 AND sales_returns > 0
    GROUP BY ALL
), sold AS (
    SELECT txn_no, account_no, product_id, sale_date, sum(sales_amount)::DOUBLE AS amount
    FROM known
    WHERE txn_no >= 10000 AND sales_amount > 0
    GROUP BY ALL
)
SELECT r.*, s.txn_no AS invoice_no, s.sale_date AS invoice_date, s.amount AS invoiced_amount,
       (r.sale_date - s.sale_date)::INTEGER AS days_since_sale
FROM returned r
LEFT JOIN sold s
  ON r.account_no = s.account_no AND r.product_id = s.product_id AND s.sale_date <= r.sale_date
QUALIFY row_number() OVER (PARTITION BY r.txn_no, r.account_no, r.product_id, r.sale_date
                           ORDER BY s.sale_date DESC, s.txn_no DESC) = 1
