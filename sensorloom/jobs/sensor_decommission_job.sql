SELECT table_name, day, count(*) AS rows_before,
    count(*) FILTER (retired IS NOT TRUE) AS rows_kept, count(*) FILTER (retired) AS rows_moved,
    count(DISTINCT serial_number) FILTER (retired) AS sensors_moved
FROM (
    SELECT 'sensor_archive' AS table_name, coalesce(strftime(ts, '%Y%m%d'), 'undated') AS day,
        serial_number
    FROM sensor_archive
    UNION ALL SELECT 'sensor_summary', left(time_bucket, 8), serial_number FROM sensor_summary
    UNION ALL
    SELECT 'sensor_full_summary', left(time_bucket, 8), serial_number FROM sensor_full_summary
)
LEFT JOIN sensor_meta USING (serial_number)
GROUP BY ALL
