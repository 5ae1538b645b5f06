WITH messages AS (
    SELECT DISTINCT *, CASE WHEN abs(epoch_us(ts) - epoch_us(written_at)) <= 365 * 86400000000
        THEN epoch_us(ts) - epoch_us(written_at) END AS ahead
    FROM sensor_archive WHERE serial_number <> ''
),
errors AS (
    SELECT edge_id, floor(quantile_disc(ahead, 0.5) / 60000000 + 0.5)::BIGINT AS error
    FROM messages WHERE edge_id <> '' GROUP BY ALL
),
spellings AS (
    SELECT lower(trim(serial_number, ' ')) AS plain, min(serial_number) AS registered
    FROM sensor_meta GROUP BY 1 HAVING count(*) = 1
)
SELECT seq, edge_id, coalesce(registered, m.serial_number) AS serial_number,
    CASE WHEN ahead IS NULL THEN written_at ELSE m.ts - to_minutes(coalesce(error, 0)) END AS ts,
    depth, value, written_at, m.ts AS original_ts,
    coalesce(registered <> m.serial_number, false) AS serial_fixed,
    CASE WHEN ahead IS NULL THEN 'arrival' WHEN error <> 0 THEN 'clock' ELSE 'none' END AS time_fix
FROM messages m
LEFT JOIN errors USING (edge_id)
LEFT JOIN spellings ON plain = lower(trim(m.serial_number, ' '))
