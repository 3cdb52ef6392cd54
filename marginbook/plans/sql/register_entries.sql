-- Every entry of the USD register, typed.
SELECT whole_number(invoice_text) AS invoice_no, entry_no,
       plain_number(usd_text)::DOUBLE AS usd_amount, loose_date(date_text) AS usd_date,
       if(location_code = 'BYO', 'SCBYO', present(location_code)) AS usd_location,
       present(account_no) AS usd_account_no, 'USD' AS currency
FROM usd_register
