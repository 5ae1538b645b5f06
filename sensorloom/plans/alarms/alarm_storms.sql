-- uses: finite_history
SELECT hive_num, slot_start, count(DISTINCT serial_number) AS reporting_sensors,
    count(DISTINCT serial_number) FILTER (value > 101) AS alarming_sensors,
    min(ts) FILTER (value > 101) AS first_ts,
    first(serial_number ORDER BY ts, serial_number) FILTER (value > 101) AS first_serial,
    max(value) AS peak_value
FROM finite_history JOIN sensor_meta USING (serial_number)
WHERE hive_num IS NOT NULL
GROUP BY hive_num, slot_start
HAVING alarming_sensors >= 3 AND 2 * alarming_sensors >= reporting_sensors
