SELECT export_id, line_no, amount_text, sales_amount::DOUBLE AS sales_amount, returns_text,
       sales_returns::DOUBLE AS sales_returns
FROM typed_details
