-- uses: decoded
SELECT serial_number, ts FROM decoded
