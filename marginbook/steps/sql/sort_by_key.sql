SELECT row_number() OVER (ORDER BY location) AS position, location, gross_profit
FROM gross_profit_by_location
