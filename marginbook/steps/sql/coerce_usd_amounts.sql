SELECT entry_no, present(usd_text) AS usd_text, plain_number(usd_text)::DOUBLE AS usd_amount
FROM usd_register
