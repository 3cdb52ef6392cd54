SELECT entry_no, product_id, cost FROM cost_entries
