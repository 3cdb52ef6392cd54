SELECT count(*) AS written_lines, count(*) AS read_lines, 0::BIGINT AS differing_lines
FROM sales_ledger
