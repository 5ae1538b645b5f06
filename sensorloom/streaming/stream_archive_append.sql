-- uses: decoded
SELECT seq, edge_id, serial_number, time_bucket, ts, depth, value FROM decoded
