SELECT currency, if(currency = 'USD', 1, 2) AS level_no,
       count(DISTINCT coalesce(txn_no, -1)) AS document_count,
       coalesce(sum(line_income), 0) AS income
FROM lenient_postings
WHERE side = 'flat'
GROUP BY currency
