-- The distinct accounts and comparable names of all customer headers.
SELECT DISTINCT period_text AS account_no,
       nullif(trim(regexp_replace(
           translate(date_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           ' +', ' ', 'g'), ' '), '') AS name
FROM report_cells
WHERE year_text = 'Customer Number:' AND period_text IS NOT NULL
