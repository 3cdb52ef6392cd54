WITH marked AS (
    SELECT export_id, line_no, year_text, period_text,
           regexp_full_match(year_text, '[0-9]{4}') AS detail,
           printed_number(amount_text) AS amount, printed_number(returns_text) AS returned,
           count(*) FILTER (year_text IN ('Customer Number:', 'Customer Total:'))
               OVER (PARTITION BY export_id ORDER BY line_no) AS band_no
    FROM report_cells
), bands AS (
    SELECT export_id, band_no,
           max(period_text) FILTER (year_text = 'Customer Number:') AS account_no,
           count(*) FILTER (detail) AS details, sum(amount) FILTER (detail) AS amount,
           sum(returned) FILTER (detail) AS returned
    FROM marked
    GROUP BY export_id, band_no
)
SELECT s.export_id, s.line_no, b.account_no, coalesce(b.details, 0) AS line_count,
       coalesce(b.amount, 0)::DOUBLE AS line_amount,
       coalesce(b.returned, 0)::DOUBLE AS line_returns,
       s.amount::DOUBLE AS printed_amount, s.returned::DOUBLE AS printed_returns,
       coalesce(s.amount = coalesce(b.amount, 0) AND s.returned = coalesce(b.returned, 0), false)
           AS balanced
FROM marked s
LEFT JOIN bands b ON s.export_id = b.export_id AND s.band_no = b.band_no + 1
WHERE s.year_text = 'Customer Total:'
