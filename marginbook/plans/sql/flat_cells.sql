-- The flat rows with their missing cells as nulls.
SELECT present(txn_text) AS txn_text, present(date_text) AS date_text,
       present(location_code) AS location_code, present(salesperson) AS salesperson,
       present(quantity_text) AS quantity_text, present(amount_text) AS amount_text,
       present(returns_text) AS returns_text, present(account_no) AS account_no,
       present(product_id) AS product_id, present(product_name) AS product_name, received_at
FROM flat_sales
