-- uses: valid_readings
WITH marked AS (
    SELECT *,
        ts > lag(ts) OVER (PARTITION BY serial_number ORDER BY ts) + INTERVAL 60 SECOND AS opens
    FROM valid_readings
)
SELECT serial_number, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
    count(*) FILTER (value > 101) AS alarms
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY serial_number ORDER BY ts) AS burst
    FROM marked
)
GROUP BY serial_number, burst
