SELECT file_id, record_no,
       document_number(cells[list_position(keys, 'transactionnumber')]) AS txn_no,
       loose_date(cells[list_position(keys, 'date')]) AS sale_date,
       regexp_replace(present(cells[list_position(keys, 'location')]), '^118ENT$', 'RET118')
           AS location,
       present(cells[list_position(keys, 'salesprsn')]) AS salesperson,
       printed_number(cells[list_position(keys, 'quantity')])::DOUBLE AS quantity,
       printed_number(cells[list_position(keys, 'salesamount')])::DOUBLE AS sales_amount,
       printed_number(cells[list_position(keys, 'salesreturns')])::DOUBLE AS sales_returns,
       present(cells[list_position(keys, 'accnum')]) AS account_no,
       present(cells[list_position(keys, 'productid')]) AS product_id,
       present(cells[list_position(keys, 'productname')]) AS product_name
FROM delivered_files
JOIN delivered_records USING (file_id)
WHERE layout = 'flat' AND record_no > 0 AND len(cells) = len(keys)
