-- uses: finite_history
SELECT serial_number, ts, value, count(*) OVER w AS baseline_count,
    avg(value) OVER w AS baseline_avg, stddev_samp(value) OVER w AS baseline_stddev,
    (value - baseline_avg) / baseline_stddev AS z
FROM finite_history
WINDOW w AS (
    PARTITION BY serial_number ORDER BY epoch_ms(ts) RANGE BETWEEN 600000 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_count >= 5 AND min(value) OVER w < max(value) OVER w AND abs(z) > 4
