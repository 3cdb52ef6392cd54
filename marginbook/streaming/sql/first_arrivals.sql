-- Each distinct flat line with the time of its first arrival.
SELECT * EXCLUDE (received_at), min(received_at) AS first_received_at
FROM typed_flat_rows
GROUP BY ALL
