SELECT entry_no, invoice_no, currency FROM register_entries
