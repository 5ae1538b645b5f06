-- uses: distinct_messages, valid_readings
SELECT serial_number, ts::DATE AS day,
    count(*) FILTER (NOT live) AS archived, count(*) FILTER (live) AS streamed,
    count(*) FILTER (value > 101) AS alarms,
    avg(value) FILTER (isfinite(value)) AS avg_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM (
    SELECT serial_number, ts, value, false AS live FROM distinct_messages
    UNION ALL
    SELECT serial_number, ts, value, true FROM valid_readings
)
GROUP BY ALL
