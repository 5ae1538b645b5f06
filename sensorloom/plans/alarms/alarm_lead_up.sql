-- uses: finite_history
SELECT serial_number, ts, value,
    count(*) OVER earlier AS readings_before, avg(value) OVER earlier AS avg_before,
    max(value) OVER earlier AS max_before,
    count(*) OVER later AS readings_after, avg(value) OVER later AS avg_after,
    max(value) OVER later AS max_after
FROM finite_history
WINDOW w AS (PARTITION BY serial_number ORDER BY epoch_ms(ts)),
    earlier AS (w RANGE BETWEEN 300000 PRECEDING AND 1 PRECEDING),
    later AS (w RANGE BETWEEN 1 FOLLOWING AND 300000 FOLLOWING)
QUALIFY value > 101 AND coalesce(lag(value) OVER w <= 101, true)
