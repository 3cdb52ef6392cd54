-- The cells of every record of the well-quoted files; the header is record 0.
WITH texts AS (
    SELECT file_id, regexp_extract_all(text, '("[^"]*"|[^"\n])*(\n|$)') AS pieces
    FROM delivered_texts
    WHERE well_quoted
), pieces AS (
    SELECT file_id, generate_subscripts(pieces, 1) AS piece_no,
           regexp_replace(unnest(pieces), '\r?\n$', '') AS record
    FROM texts
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY piece_no) - 1 AS record_no,
       [if(cell LIKE '"%', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)
        FOR cell IN regexp_extract_all(record || ',', '(("[^"]*")+|[^",]*),', 1)] AS cells
FROM pieces
WHERE record != ''
