WITH further AS (
    SELECT file_id, record_no,
           [key || '=' || cells[list_position(keys, key)]
            FOR key IN list_sort(list_distinct(keys))
            IF cells[list_position(keys, key)] NOT IN ('', 'NA') AND NOT list_contains(
                ['', 'date', 'transactionnumber', 'location', 'salesprsn', 'quantity',
                 'salesamount', 'salesreturns']
                || if(layout = 'report', ['year', 'prd', 'type', 'costofsales', 'percent'],
                      ['accnum', 'productid', 'productname']), key)] AS extra_cells
    FROM delivered_files
    JOIN delivered_records USING (file_id)
), firsts AS (
    SELECT * EXCLUDE (file_id, record_no), min(file_id) AS first_file_id
    FROM delivered_lines
    JOIN further USING (file_id, record_no)
    GROUP BY ALL
)
SELECT * REPLACE (quantity::DOUBLE AS quantity, sales_amount::DOUBLE AS sales_amount,
                  sales_returns::DOUBLE AS sales_returns)
FROM firsts
