-- uses: valid_readings
SELECT serial_number, time_bucket, count(*)::INTEGER AS row_count,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS avg_value
FROM valid_readings
WHERE abs(epoch_us(ts) - epoch_us(broker_ts)) <= 600000000
GROUP BY ALL
