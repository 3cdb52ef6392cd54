SELECT entry_no, invoice_no, usd_amount, usd_date, usd_location, usd_account_no
FROM register_entries
