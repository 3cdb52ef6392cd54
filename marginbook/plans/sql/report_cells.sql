-- The banded report with its missing cells as nulls.
SELECT export_id, line_no, present(year_text) AS year_text, present(period_text) AS period_text,
       present(date_text) AS date_text, present(doc_type) AS doc_type,
       present(txn_text) AS txn_text, present(location_code) AS location_code,
       present(salesperson) AS salesperson, present(quantity_text) AS quantity_text,
       present(amount_text) AS amount_text, present(returns_text) AS returns_text,
       present(booked_cost_text) AS booked_cost_text, present(percent_text) AS percent_text
FROM report_rows
