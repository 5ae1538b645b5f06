-- uses: stream_summary_upsert
SELECT serial_number, time_bucket, row_count, max_value, avg_value,
    hive_num, floor, wing, sensor_type
FROM stream_summary_upsert JOIN sensor_meta USING (serial_number)
