-- uses: history, valid_readings
WITH detail AS (
    SELECT serial_number, ts, written_at + INTERVAL 7 DAY AS expiry
    FROM (
        SELECT 0 AS streamed, seq, serial_number, ts, written_at FROM history
        UNION ALL
        SELECT 1, seq, serial_number, date_trunc('millisecond', ts), broker_ts FROM valid_readings
    )
    QUALIFY row_number() OVER (PARTITION BY serial_number, ts ORDER BY streamed DESC, seq DESC) = 1
),
reads AS (
    SELECT to_hours(unnest([0, 24, 72, 144])) + greatest(
        (SELECT max(written_at) FROM sensor_archive), (SELECT max(broker_ts) FROM sensor_frames)
    ) AS read_at
)
SELECT read_at, serial_number, count(*) AS live_rows, min(ts) AS oldest_ts, max(ts) AS newest_ts,
    min(expiry) AS next_expiry
FROM detail JOIN reads ON expiry > read_at
GROUP BY ALL
