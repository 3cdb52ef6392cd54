SELECT invoice_no, usd_amount, count(txn_no) AS line_count,
       sum(sales_amount)::DOUBLE AS local_amount,
       if(line_count > 0 AND usd_account_no IS NOT NULL,
          count(*) FILTER (account_no = usd_account_no) > 0, NULL) AS account_agrees,
       if(line_count > 0 AND usd_date IS NOT NULL,
          count(*) FILTER (sale_date = usd_date) > 0, NULL) AS date_agrees,
       if(line_count > 0 AND usd_location IS NOT NULL,
          count(*) FILTER (location = usd_location) > 0, NULL) AS location_agrees
FROM keep_first_per_invoice
LEFT JOIN exact_history ON txn_no = invoice_no
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no, usd_amount, usd_account_no, usd_date, usd_location
