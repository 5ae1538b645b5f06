-- uses: history
SELECT serial_number, edge_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
    lag(edge_id) OVER (PARTITION BY serial_number ORDER BY min(ts)) AS previous_edge_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY ts)
        - row_number() OVER (PARTITION BY serial_number, edge_id ORDER BY ts) AS run
    FROM history WHERE edge_id <> ''
)
GROUP BY serial_number, edge_id, run
