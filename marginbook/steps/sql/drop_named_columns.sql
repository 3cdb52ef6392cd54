SELECT * EXCLUDE (year_text, period_text, doc_type, booked_cost_text, percent_text)
FROM rows_in_context
WHERE year_text = '2020'
