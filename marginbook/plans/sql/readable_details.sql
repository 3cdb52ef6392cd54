-- The detail rows that no cell keeps out of the ledger.
SELECT export_id, line_no, booked_cost_text, txn_no, sale_date, location, salesperson, quantity,
       sales_amount, sales_returns, account_no, account_name, product_id, product_name
FROM typed_details
ANTI JOIN rejected_report_lines USING (export_id, line_no)
