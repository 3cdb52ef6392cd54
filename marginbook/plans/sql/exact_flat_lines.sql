-- The distinct clean flat lines, with exact numbers.
SELECT DISTINCT * EXCLUDE (received_at) FROM typed_flat_rows
