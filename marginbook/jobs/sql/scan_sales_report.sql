SELECT file_id, record_no,
       present(cells[list_position(keys, 'year')]) AS year_text,
       present(cells[list_position(keys, 'prd')]) AS period_text,
       present(cells[list_position(keys, 'date')]) AS date_text,
       present(cells[list_position(keys, 'type')]) AS doc_type,
       present(cells[list_position(keys, 'transactionnumber')]) AS txn_text,
       present(cells[list_position(keys, 'location')]) AS location_code,
       present(cells[list_position(keys, 'salesprsn')]) AS salesperson,
       present(cells[list_position(keys, 'quantity')]) AS quantity_text,
       present(cells[list_position(keys, 'salesamount')]) AS amount_text,
       present(cells[list_position(keys, 'salesreturns')]) AS returns_text,
       present(cells[list_position(keys, 'costofsales')]) AS booked_cost_text,
       present(cells[list_position(keys, 'percent')]) AS percent_text
FROM delivered_files
JOIN delivered_records USING (file_id)
WHERE layout = 'report' AND record_no > 0 AND len(cells) = len(keys)
