-- uses: distinct_messages
SELECT seq, edge_id, serial_number, strftime(ts, '%Y%m%d%H%M') AS time_bucket, ts, depth, value
FROM distinct_messages
WHERE value > 101
