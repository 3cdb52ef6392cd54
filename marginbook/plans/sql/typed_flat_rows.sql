-- Every flat row, typed leniently.
SELECT document_number(txn_text) AS txn_no, loose_date(date_text) AS sale_date,
       if(location_code = '118ENT', 'RET118', location_code) AS location, salesperson,
       printed_number(quantity_text) AS quantity, printed_number(amount_text) AS sales_amount,
       printed_number(returns_text) AS sales_returns, account_no, product_id, product_name,
       received_at
FROM flat_cells
