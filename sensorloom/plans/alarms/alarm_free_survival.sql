-- uses: finite_history
WITH spells AS (
    SELECT coalesce(nullif(lower(trim(vendor)), ''), 'unknown') AS maker,
        min(ts) FILTER (value > 101) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS relapse,
        max(ts) OVER (PARTITION BY serial_number) AS last_ts, ts
    FROM finite_history JOIN sensor_meta USING (serial_number)
    WHERE abs(epoch_us(ts) - epoch_us(written_at)) <= 72 * 3600000000
    WINDOW w AS (PARTITION BY serial_number ORDER BY ts)
    QUALIFY value <= 101 AND lag(value) OVER w > 101
),
lengths AS (
    SELECT maker AS vendor,
        (epoch_us(coalesce(relapse, last_ts)) - epoch_us(ts) + 3599999999) // 3600000000 AS hours,
        (sum(count(*)) OVER (PARTITION BY vendor ORDER BY hours DESC))::BIGINT AS at_risk,
        count(relapse) AS relapses, count(*) - count(relapse) AS censored
    FROM spells GROUP BY 1, 2
)
SELECT *, product(1 - relapses / at_risk) OVER (PARTITION BY vendor ORDER BY hours) AS survival
FROM lengths
