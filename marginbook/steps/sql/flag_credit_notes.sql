SELECT export_id, line_no, doc_type, txn_no, txn_no < 10000 AS is_credit_note FROM typed_details
