-- Each delivered file's header keys and layout.
SELECT t.file_id, t.original,
       [lower(regexp_replace(name, '[^A-Za-z]', '', 'g')) FOR name IN h.cells] AS keys,
       CASE WHEN NOT t.well_quoted THEN 'bad_quotes'
            WHEN h.cells IS NULL THEN 'empty'
            WHEN list_has_all(keys, ['year', 'prd', 'date', 'type', 'transactionnumber',
                                     'location', 'salesprsn', 'quantity', 'salesamount',
                                     'salesreturns', 'costofsales', 'percent']) THEN 'report'
            WHEN list_has_all(keys, ['date', 'transactionnumber', 'location', 'salesamount',
                                     'salesreturns', 'productid']) THEN 'flat'
            ELSE 'unknown' END AS layout
FROM delivered_texts t
LEFT JOIN delivered_records h ON t.file_id = h.file_id AND h.record_no = 0
