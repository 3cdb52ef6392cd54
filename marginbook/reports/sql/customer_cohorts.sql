WITH taken AS (
    SELECT *, min(sale_date) OVER (PARTITION BY account_no) AS first_date
    FROM exact_flat_lines
    WHERE txn_no >= 10000 AND account_no IS NOT NULL AND sale_date IS NOT NULL
), aged AS (
    SELECT account_no, txn_no, strftime(first_date, '%Y-%m') AS cohort_month,
           date_diff('month', first_date, sale_date)::INTEGER AS months_since
    FROM taken
), sizes AS (
    SELECT cohort_month, count(DISTINCT account_no) AS size FROM aged GROUP BY cohort_month
)
SELECT cohort_month, months_since, count(DISTINCT account_no) AS active_customers,
       count(DISTINCT txn_no) AS invoice_count, any_value(size) AS cohort_size,
       active_customers / cohort_size AS retention
FROM aged
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since
