WITH entries AS (
    SELECT entry_no, strict_date(date_text) AS rate_date, plain_number(rate_text)::DOUBLE AS rate
    FROM exchange_rates
    WHERE present(date_text) IS NULL OR rate_date IS NOT NULL
)
SELECT DISTINCT rate_date, rate,
       coalesce(rate_date IS NOT NULL
                AND rate = arg_max(rate, entry_no) FILTER (rate > 0) OVER (PARTITION BY rate_date),
                false) AS usable
FROM entries
