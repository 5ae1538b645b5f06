-- The decoded frames that have a sensor and a time.
-- uses: decoded
SELECT * FROM decoded WHERE ts IS NOT NULL AND serial_number <> ''
