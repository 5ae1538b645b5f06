-- uses: finite_history
WITH cells AS (
    SELECT hive_num, lower(sensor_type) AS kind, serial_number, slot_start, avg(value) AS sensor_avg
    FROM finite_history JOIN sensor_meta USING (serial_number)
    WHERE hive_num IS NOT NULL AND sensor_type IS NOT NULL
    GROUP BY ALL
), slots AS (
    SELECT hive_num, kind, slot_start, count(*) AS peers, median(sensor_avg) AS peer_median,
        mad(sensor_avg) AS peer_mad
    FROM cells GROUP BY ALL
)
SELECT serial_number, slot_start, peers, sensor_avg, peer_median, peer_mad,
    sensor_avg - peer_median AS deviation
FROM cells JOIN slots USING (hive_num, kind, slot_start)
WHERE peers >= 3
