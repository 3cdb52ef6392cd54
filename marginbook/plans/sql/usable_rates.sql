-- The one usable rate of each day that has any.
SELECT rate_date, rate AS usable_rate FROM scan_exchange_rates WHERE usable
