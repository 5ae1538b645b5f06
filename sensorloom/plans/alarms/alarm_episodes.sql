-- uses: finite_history
WITH marked AS (
    SELECT *, NOT coalesce(
        lag(value) OVER w > 101 AND ts <= lag(ts) OVER w + INTERVAL 300 SECOND, false) AS opens
    FROM finite_history
    WINDOW w AS (PARTITION BY serial_number ORDER BY ts)
), episodes AS (
    SELECT serial_number, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
        max(value) AS peak_value, first(ts ORDER BY value DESC, ts) AS peak_ts
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY serial_number ORDER BY ts) AS episode
        FROM marked WHERE value > 101
    )
    GROUP BY serial_number, episode
)
SELECT e.*, n.ts AS cleared_ts
FROM episodes e
ASOF LEFT JOIN (SELECT * FROM finite_history WHERE value <= 101) n
    ON e.serial_number = n.serial_number AND e.end_ts < n.ts
