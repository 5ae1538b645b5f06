-- uses: history
WITH levels AS (
    SELECT *, lag(level) OVER (PARTITION BY serial_number, measure ORDER BY ts) AS previous
    FROM (
        SELECT serial_number, ts, unnest(['depth', 'value']) AS measure,
            unnest([depth, value]) AS level
        FROM history
    )
    WHERE isfinite(level)
), thresholds AS (
    SELECT measure, unnest(range(51, 202, 10))::INTEGER AS threshold
    FROM (VALUES ('depth'), ('value')) AS measures(measure)
)
SELECT t.measure, threshold, count(level) AS alarms, count(DISTINCT serial_number) AS sensors,
    count(level) FILTER (previous IS NULL OR previous <= threshold) AS onsets
FROM thresholds t LEFT JOIN levels l ON t.measure = l.measure AND level > threshold
GROUP BY ALL
