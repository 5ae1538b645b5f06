-- uses: history
WITH gaps AS (
    SELECT serial_number, ts AS gap_start,
        lead(ts) OVER (PARTITION BY serial_number ORDER BY ts) AS gap_end,
        (epoch_ms(gap_end) - epoch_ms(ts)) / 1000 AS gap_seconds, edge_id
    FROM history
    QUALIFY gap_seconds > 30
)
SELECT g.*, CASE WHEN g.edge_id <> '' THEN count(h.ts) END AS gateway_readings
FROM gaps g LEFT JOIN history h ON h.edge_id = g.edge_id AND h.ts > gap_start AND h.ts < gap_end
GROUP BY g.serial_number, gap_start, gap_end, gap_seconds, g.edge_id
