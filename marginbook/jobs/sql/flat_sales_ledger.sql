SELECT DISTINCT * EXCLUDE (side, account_name) FROM lenient_postings WHERE side = 'flat'
