-- Each valid message of the archive once.
SELECT DISTINCT * FROM sensor_archive WHERE ts IS NOT NULL AND serial_number <> ''
