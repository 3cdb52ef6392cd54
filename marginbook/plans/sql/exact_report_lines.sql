-- The distinct clean report lines, with exact numbers.
SELECT DISTINCT * EXCLUDE (export_id, line_no, booked_cost_text) FROM readable_details
