WITH active AS (
    SELECT serial_number, hive_num FROM sensor_meta
    WHERE hive_num IS NOT NULL AND retired IS NOT TRUE
), heard AS (
    SELECT DISTINCT serial_number, hive_num, ts::DATE AS day, date_trunc('minute', ts) AS minute
    FROM sensor_archive JOIN active USING (serial_number)
    WHERE ts IS NOT NULL
)
SELECT serial_number, day, hive_num, expected_minutes, count(minute) AS heard_minutes,
    heard_minutes / expected_minutes AS availability
FROM active
JOIN (SELECT hive_num, day, count(DISTINCT minute) AS expected_minutes FROM heard GROUP BY ALL)
    USING (hive_num)
LEFT JOIN heard USING (serial_number, hive_num, day)
GROUP BY serial_number, day, hive_num, expected_minutes
