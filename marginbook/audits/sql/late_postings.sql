SELECT strftime(sale_date, '%Y-%m') AS sale_month,
       ((try_cast(year_text AS INTEGER) - year(sale_date)) * 12
        + period - month(sale_date))::INTEGER AS months_late,
       count(*) AS line_count, count(DISTINCT txn_text) AS document_count,
       coalesce(sum(printed_number(amount_text)), 0)::DOUBLE AS local_amount
FROM (
    SELECT *, whole_number(period_text) AS period, strict_date(date_text) AS sale_date
    FROM report_cells
)
WHERE regexp_full_match(year_text, '[0-9]{4}') AND period BETWEEN 1 AND 12
  AND sale_date IS NOT NULL
GROUP BY ALL
