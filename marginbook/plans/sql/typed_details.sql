-- The year's detail rows with their typed cells, readable or not.
SELECT *, document_number(txn_text) AS txn_no, strict_date(date_text) AS sale_date,
       if(location_code = '118ENT', 'RET118', location_code) AS location,
       printed_number(quantity_text) AS quantity, printed_number(amount_text) AS sales_amount,
       printed_number(returns_text) AS sales_returns
FROM rows_in_context
WHERE year_text = '2020'
