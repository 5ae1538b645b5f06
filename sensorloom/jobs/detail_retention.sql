-- uses: history
SELECT edge_id, serial_number, strftime(ts, '%Y%m%d%H%M') AS time_bucket, ts, depth, value,
    written_at + INTERVAL 604800 SECOND AS expires_at
FROM history
WHERE expires_at > (SELECT max(written_at) FROM sensor_archive)
