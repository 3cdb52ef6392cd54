SELECT txn_no, sale_date, product_id, currency,
       if(currency = 'USD', line_income, sales_amount) AS taxable, 0.145e0 * taxable AS vat
FROM valued_lines
