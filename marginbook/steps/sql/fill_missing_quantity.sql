SELECT export_id, line_no, quantity_text, if(quantity_text IS NULL, 0, quantity)::DOUBLE AS quantity
FROM typed_details
