-- Each delivered file without its byte order mark, and whether all its cells are well quoted.
SELECT file_id, present(csv_text) AS original,
       regexp_replace(coalesce(original, ''), '^\x{FEFF}', '') AS text,
       regexp_full_match(
           text, '(("([^"]|"")*"|[^",\n]*)(,|\r?\n))*("([^"]|"")*"|[^",\n]*)') AS well_quoted
FROM csv_exports
