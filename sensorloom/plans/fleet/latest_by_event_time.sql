-- uses: distinct_messages
SELECT serial_number, seq, edge_id, ts, depth, value,
    first_value(ts) OVER (PARTITION BY serial_number ORDER BY seq DESC) AS last_written_ts,
    last_written_ts < ts AS displaced
FROM distinct_messages
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY ts DESC, seq DESC) = 1
