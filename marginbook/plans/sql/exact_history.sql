-- The distinct lines of both exports, and where each was found.
SELECT * EXCLUDE (side), if(count(DISTINCT side) = 2, 'both', min(side)) AS origin
FROM (
    SELECT * EXCLUDE (account_name), 'report' AS side FROM exact_report_lines
    UNION ALL
    SELECT *, 'flat' FROM exact_flat_lines
)
GROUP BY ALL
