SELECT DISTINCT date_text, txn_text, location_code, salesperson, quantity_text, amount_text,
       returns_text, account_no, account_name, product_id, product_name
FROM rows_in_context
WHERE year_text = '2020'
