-- uses: finite_history
SELECT serial_number, ts, value, lag(value) OVER w AS previous_value,
    value - previous_value AS delta,
    (epoch_ms(ts) - epoch_ms(lag(ts) OVER w)) / 1000 AS elapsed_seconds,
    delta / elapsed_seconds AS rate_per_second
FROM finite_history
WINDOW w AS (PARTITION BY serial_number ORDER BY ts)
QUALIFY elapsed_seconds <= 60 AND abs(delta) > 20
