WITH fresh AS (SELECT * FROM sensor_summary JOIN sensor_meta USING (serial_number))
SELECT * FROM fresh
UNION ALL
SELECT * FROM sensor_full_summary ANTI JOIN fresh USING (serial_number, time_bucket)
