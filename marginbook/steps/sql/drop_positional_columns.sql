SELECT entry_no, present(invoice_text) AS invoice_text, present(usd_text) AS usd_text
FROM usd_register
