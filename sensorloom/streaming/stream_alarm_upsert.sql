-- uses: stored_readings
SELECT * EXCLUDE (seq) FROM stored_readings
WHERE value > 101
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY seq DESC) = 1
