-- The valid readings as the keyed tables store them, to the millisecond.
-- uses: valid_readings
SELECT seq, edge_id, serial_number, time_bucket, date_trunc('millisecond', ts) AS ts, depth, value
FROM valid_readings
