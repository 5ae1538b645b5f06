-- uses: located
SELECT serial_number, 'no_placement' AS problem FROM sensor_meta
WHERE hive_num IS NULL OR floor IS NULL OR wing IS NULL
UNION ALL
SELECT serial_number, 'no_type' FROM sensor_meta WHERE coalesce(sensor_type, '') = ''
UNION ALL
SELECT serial_number, 'bad_coordinates' FROM sensor_meta ANTI JOIN located USING (serial_number)
UNION ALL
SELECT serial_number, 'zero_coordinates' FROM located WHERE lat = 0 AND lon = 0
UNION ALL
SELECT serial_number, 'lat_long_mismatch' FROM sensor_meta
WHERE lat_long <> latitude || ',' || longitude
UNION ALL
SELECT serial_number, 'made_after_deploy' FROM sensor_meta WHERE manuf_date > deploy_date
UNION ALL
SELECT serial_number, 'maintained_before_deploy' FROM sensor_meta WHERE main_date < deploy_date
