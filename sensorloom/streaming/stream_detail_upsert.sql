-- uses: stored_readings
SELECT * EXCLUDE (seq) FROM stored_readings
QUALIFY row_number() OVER (PARTITION BY serial_number, ts ORDER BY seq DESC) = 1
