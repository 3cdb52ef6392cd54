SELECT table_name, location_code,
       CASE WHEN table_name = 'usd_register' AND location_code = 'BYO' THEN 'SCBYO'
            WHEN table_name != 'usd_register' AND location_code = '118ENT' THEN 'RET118'
            ELSE location_code END AS location,
       count(*) AS row_count
FROM (
    SELECT 'report_rows' AS table_name, location_code FROM report_rows
    UNION ALL
    SELECT 'flat_sales', location_code FROM flat_sales
    UNION ALL
    SELECT 'usd_register', location_code FROM usd_register
)
WHERE present(location_code) IS NOT NULL
GROUP BY table_name, location_code
