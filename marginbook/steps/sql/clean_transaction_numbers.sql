SELECT export_id, line_no, txn_text, txn_no FROM typed_details
