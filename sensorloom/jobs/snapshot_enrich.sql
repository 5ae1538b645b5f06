SELECT left(time_bucket, 11) AS slot, *
FROM sensor_summary JOIN sensor_meta USING (serial_number)
WHERE starts_with(time_bucket, (SELECT left(max(time_bucket), 11) FROM sensor_summary))
