-- uses: history
SELECT CASE grouping(vendor, sensor_type)
        WHEN 0 THEN 'vendor_type' WHEN 1 THEN 'vendor' WHEN 2 THEN 'type' ELSE 'all' END AS level,
    vendor, sensor_type, count(DISTINCT serial_number) AS sensors, count(ts) AS readings,
    count(ts) FILTER (value IS NULL OR NOT isfinite(value)) AS missing,
    count(ts) FILTER (isfinite(value) AND value > 101) AS alarms,
    count(DISTINCT serial_number) FILTER (isfinite(value) AND value > 101) AS alarming_sensors,
    alarms / nullif(readings, 0) AS alarm_rate
FROM (
    SELECT serial_number, coalesce(nullif(lower(trim(vendor, ' ')), ''), 'unknown') AS vendor,
        coalesce(nullif(lower(trim(sensor_type, ' ')), ''), 'unknown') AS sensor_type
    FROM sensor_meta
)
LEFT JOIN history USING (serial_number)
GROUP BY CUBE (vendor, sensor_type)
