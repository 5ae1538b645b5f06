-- uses: stream_last_upsert
SELECT hive_num, coalesce(nullif(lower(trim(sensor_type)), ''), 'unknown') AS sensor_type,
    count(*) AS sensors, count(ts) AS reporting, count(*) FILTER (value > 101) AS alarming,
    avg(value) FILTER (isfinite(value)) AS avg_value,
    max(value) FILTER (isfinite(value)) AS max_value, max(ts) AS newest_ts
FROM sensor_meta LEFT JOIN stream_last_upsert USING (serial_number)
WHERE retired IS NOT TRUE
GROUP BY 1, 2
