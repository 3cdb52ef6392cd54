WITH counts AS (
    SELECT f.file_id, count(*) FILTER (record_no > 0 AND len(cells) = len(keys)) AS good_records,
           count(*) FILTER (len(cells) != len(keys)) AS ragged_records
    FROM delivered_files f
    JOIN delivered_records r USING (file_id)
    WHERE layout IN ('report', 'flat')
    GROUP BY f.file_id
)
SELECT file_id, layout, good_records, ragged_records,
       if(original IS NULL, NULL, nullif(min(file_id) OVER (PARTITION BY original), file_id))
           AS copy_of
FROM delivered_files
LEFT JOIN counts USING (file_id)
