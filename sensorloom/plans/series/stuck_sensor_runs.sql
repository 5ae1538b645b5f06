-- uses: finite_history
SELECT serial_number, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY ts)
        - row_number() OVER (PARTITION BY serial_number, value ORDER BY ts) AS run
    FROM finite_history
)
GROUP BY serial_number, value, run
HAVING readings >= 6
