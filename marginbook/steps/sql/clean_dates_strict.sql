SELECT export_id, line_no, date_text, sale_date FROM typed_details
