-- uses: history
SELECT edge_id, serial_number, strftime(ts, '%Y%m%d%H%M') AS time_bucket, ts, depth, value,
    (row_number() OVER (PARTITION BY serial_number, time_bucket ORDER BY ts DESC))::INTEGER
        AS recency
FROM history
