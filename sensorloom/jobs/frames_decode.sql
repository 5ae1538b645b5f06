-- uses: decoded
SELECT seq, broker_ts, edge_id, serial_number, time_bucket, ts, depth, value FROM decoded
