WITH taken AS (
    SELECT * FROM sales_ledger
    WHERE txn_no >= 10000 AND account_no IS NOT NULL AND sale_date IS NOT NULL
), homes AS (
    SELECT account_no, location AS home
    FROM taken
    WHERE location IS NOT NULL
    GROUP BY account_no, location
    QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY count(*) DESC, location) = 1
)
SELECT account_no, ((SELECT max(sale_date) FROM taken) - max(sale_date))::INTEGER AS recency_days,
       count(DISTINCT txn_no) AS invoice_count, coalesce(sum(line_income), 0) AS income,
       count(DISTINCT txn_no) FILTER (currency = 'USD') / invoice_count AS usd_share,
       count(DISTINCT product_id) AS product_count, any_value(home) AS home_location
FROM taken
LEFT JOIN homes USING (account_no)
GROUP BY account_no
