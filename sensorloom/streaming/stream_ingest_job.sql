-- uses: stream_archive_append, stream_detail_upsert, stream_summary_upsert
-- uses: stream_last_upsert, stream_alarm_upsert
SELECT serial_number, archive_rows, detail_rows, summary_rows, summary_readings,
    l.ts AS last_ts, l.value AS last_value, a.ts AS alarm_ts, a.value AS alarm_value
FROM stream_last_upsert l
JOIN (SELECT serial_number, count(*) AS archive_rows FROM stream_archive_append GROUP BY ALL)
    USING (serial_number)
JOIN (SELECT serial_number, count(*) AS detail_rows FROM stream_detail_upsert GROUP BY ALL)
    USING (serial_number)
JOIN (
    SELECT serial_number, count(*) AS summary_rows, sum(row_count)::BIGINT AS summary_readings
    FROM stream_summary_upsert GROUP BY ALL
) USING (serial_number)
LEFT JOIN stream_alarm_upsert a USING (serial_number)
