-- Steps through each sensor's readings in the order of their arrival.
-- uses: valid_readings
WITH RECURSIVE accepted AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY seq) AS step
    FROM (
        SELECT serial_number, seq, ts, value FROM valid_readings WHERE isfinite(value)
        QUALIFY coalesce(ts > max(ts) OVER (
            PARTITION BY serial_number ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true)
    )
), walk AS (
    SELECT serial_number, 0 AS step, 0 AS normals, false AS raised, false AS was_raised
    FROM accepted WHERE step = 1
    UNION ALL
    SELECT w.serial_number, w.step + 1, if(value > 101, 0, normals + 1),
        value > 101 OR (raised AND normals + 1 < 3), raised
    FROM walk w JOIN accepted a ON a.serial_number = w.serial_number AND a.step = w.step + 1
)
SELECT serial_number, seq, ts, value, if(raised, 'raised', 'cleared') AS transition
FROM walk JOIN accepted USING (serial_number, step)
WHERE raised <> was_raised
