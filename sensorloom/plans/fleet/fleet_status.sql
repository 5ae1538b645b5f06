-- uses: distinct_messages
WITH last_readings AS (
    SELECT * FROM distinct_messages
    QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY seq DESC) = 1
), last_alarms AS (
    SELECT * FROM distinct_messages WHERE value > 101
    QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY seq DESC) = 1
)
SELECT serial_number, hive_num, floor, wing, l.ts AS last_ts, l.value AS last_value,
    a.ts AS alarm_ts, a.value AS alarm_value,
    CASE
        WHEN retired THEN 'retired'
        WHEN l.seq IS NULL THEN 'never_seen'
        WHEN l.written_at + INTERVAL 24 HOUR < (SELECT max(written_at) FROM sensor_archive)
            THEN 'silent'
        WHEN l.seq = a.seq THEN 'alarm'
        ELSE 'ok'
    END AS status
FROM sensor_meta
LEFT JOIN last_readings l USING (serial_number)
LEFT JOIN last_alarms a USING (serial_number)
