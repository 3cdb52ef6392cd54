WITH versions AS (
    SELECT max(export_id) FILTER (age = 2) OVER document AS old_export_id,
           max(export_id) OVER document AS new_export_id, * EXCLUDE (export_id)
    FROM exported_lines
    WINDOW document AS (PARTITION BY txn_no, account_no)
    QUALIFY old_export_id IS NOT NULL
), latest AS (
    SELECT * EXCLUDE (age) FROM versions WHERE age = 1
), earlier AS (
    SELECT * EXCLUDE (age) FROM versions WHERE age = 2
)
SELECT old_export_id, new_export_id, change_type,
       * EXCLUDE (old_export_id, new_export_id, change_type)
FROM (
    SELECT 'added' AS change_type, * FROM (SELECT * FROM latest EXCEPT SELECT * FROM earlier)
    UNION ALL
    SELECT 'removed', * FROM (SELECT * FROM earlier EXCEPT SELECT * FROM latest)
)
