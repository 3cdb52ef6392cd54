-- Every enriched line with its measures, before lines without a quantity are dropped.
SELECT *, if(currency = 'USD', usd_amount / 1.145e0, sales_amount / nullif(rate, 0)) AS income,
       if(currency = 'USD', sales_amount / nullif(invoice_total, 0) * income, income)
           AS allocated_income,
       if(txn_no < 10000, (0 - sales_returns) / nullif(rate, 0), allocated_income) AS line_income,
       if(product_id LIKE 'LAB%', 0, cost) AS charged_cost, line_income - charged_cost AS margin
FROM enrich_sale_lines
