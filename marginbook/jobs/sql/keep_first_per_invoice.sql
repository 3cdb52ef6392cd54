SELECT *, count(*) OVER (PARTITION BY invoice_no) AS entry_count
FROM register_entries
QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY entry_no) = 1
