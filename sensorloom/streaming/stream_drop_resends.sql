-- uses: valid_readings
SELECT DISTINCT edge_id, serial_number, ts, depth, value FROM valid_readings
