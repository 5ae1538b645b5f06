-- uses: finite_history
WITH grid AS (
    SELECT DISTINCT serial_number,
        date_trunc('minute', ts) + to_minutes(unnest(range(12))) AS grid_ts
    FROM finite_history
)
SELECT g.serial_number, grid_ts,
    CASE WHEN a.ts = grid_ts THEN a.value
        ELSE a.value + (b.value - a.value) * (epoch_ms(grid_ts) - epoch_ms(a.ts))
            / (epoch_ms(b.ts) - epoch_ms(a.ts)) END AS value,
    a.ts <> grid_ts AS interpolated
FROM grid g
ASOF JOIN finite_history a ON g.serial_number = a.serial_number AND grid_ts >= a.ts
ASOF JOIN finite_history b ON g.serial_number = b.serial_number AND grid_ts <= b.ts
WHERE b.ts <= a.ts + INTERVAL 600 SECOND
