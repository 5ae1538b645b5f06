-- uses: stream_summary_upsert, meta_load_job
SELECT * FROM stream_summary_upsert JOIN meta_load_job USING (serial_number)
