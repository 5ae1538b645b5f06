-- uses: valid_readings
WITH alarms AS (SELECT * FROM valid_readings WHERE value > 101 AND edge_id <> '')
SELECT a.seq, a.edge_id, a.serial_number, a.ts,
    count(DISTINCT b.serial_number) AS confirming_sensors
FROM alarms a
JOIN alarms b ON a.edge_id = b.edge_id AND a.serial_number <> b.serial_number
    AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 60000000
GROUP BY ALL
