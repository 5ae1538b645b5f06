-- uses: valid_readings
SELECT serial_number, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*)::INTEGER AS row_count,
    max(depth) FILTER (isfinite(depth)) AS max_depth,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS avg_value,
    stddev_samp(value) FILTER (isfinite(value)) AS stddev_value
FROM (
    SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
    FROM valid_readings
)
GROUP BY ALL
