SELECT export_id, line_no, column_name,
       if(cell_text IS NULL, 'missing', 'malformed') AS problem, cell_text
FROM (
    SELECT export_id, line_no,
           unnest(['txn_text', 'date_text', 'quantity_text', 'amount_text', 'returns_text'])
               AS column_name,
           unnest([txn_text, date_text, quantity_text, amount_text, returns_text]) AS cell_text,
           unnest([txn_no IS NULL, sale_date IS NULL, quantity IS NULL, sales_amount IS NULL,
                   sales_returns IS NULL]) AS unread
    FROM typed_details
)
WHERE unread AND (cell_text IS NOT NULL OR column_name = 'txn_text')
