-- uses: stream_summary_upsert
SELECT * FROM stream_summary_upsert JOIN sensor_meta USING (serial_number)
