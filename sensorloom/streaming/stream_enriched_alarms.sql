-- uses: valid_readings
SELECT seq, edge_id, r.serial_number, ts, value, m.serial_number IS NOT NULL AS known,
    hive_num, floor, wing, sensor_type, retired
FROM valid_readings r LEFT JOIN sensor_meta m ON r.serial_number = m.serial_number
WHERE value > 101
