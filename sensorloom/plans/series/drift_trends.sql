-- uses: finite_history
SELECT serial_number, count(*) AS readings,
    if(min(value) = max(value), 0, regr_slope(value, days)) AS slope_per_day,
    regr_intercept(value, days) AS fitted_last,
    if(min(value) = max(value), NULL, regr_r2(value, days)) AS r_squared
FROM (
    SELECT *,
        (epoch_ms(ts) - epoch_ms(max(ts) OVER (PARTITION BY serial_number))) / 86400000 AS days
    FROM finite_history
    WHERE value <= 101
        AND ts BETWEEN written_at - INTERVAL 72 HOUR AND written_at + INTERVAL 72 HOUR
)
GROUP BY serial_number
HAVING readings >= 10
