SELECT * EXCLUDE (invoice_total),
       if(currency = 'USD', usd_amount / 1.145e0, sales_amount / nullif(rate, 0)) AS income,
       CASE WHEN txn_no < 10000 THEN (0 - sales_returns) / nullif(rate, 0)
            WHEN currency = 'USD' THEN sales_amount / nullif(invoice_total, 0) * income
            ELSE income END AS line_income,
       if(txn_no < 10000, 0, line_income - cost) AS real_gross_profit,
       0.145e0 * if(currency = 'USD', line_income, sales_amount) AS vat
FROM (SELECT * REPLACE (if(product_id LIKE 'LAB%', 0, cost) AS cost) FROM enrich_sale_lines)
WHERE quantity != 0
