-- uses: finite_history
WITH holds AS (
    SELECT serial_number, value, ts,
        least(lead(ts) OVER (PARTITION BY serial_number ORDER BY ts), ts + INTERVAL 60 SECOND)
            AS ends
    FROM finite_history
), pieces AS (
    SELECT *,
        epoch_ms(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_ms(greatest(ts, hour_start))
            AS held
    FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest([0, 1])) AS hour_start FROM holds)
)
SELECT serial_number, hour_start, sum(held)::BIGINT AS covered_ms,
    sum(if(value > 101, held, 0))::BIGINT AS alarm_ms, sum(held * value) / sum(held) AS weighted_avg
FROM pieces
WHERE held > 0
GROUP BY ALL
