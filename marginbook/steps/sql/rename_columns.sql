SELECT entry_no, present(date_text) AS usd_date_text, present(location_code) AS usd_location_code,
       present(account_no) AS usd_account_no, present(invoice_text) AS invoice_text,
       present(usd_text) AS usd_text
FROM usd_register
