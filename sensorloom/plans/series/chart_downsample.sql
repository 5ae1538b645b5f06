-- uses: finite_history
SELECT serial_number, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
    min(ts) AS first_ts, first(value ORDER BY ts) AS first_value,
    max(ts) AS last_ts, last(value ORDER BY ts) AS last_value,
    first(ts ORDER BY value, ts) AS min_ts, min(value) AS min_value,
    first(ts ORDER BY value DESC, ts) AS max_ts, max(value) AS max_value
FROM finite_history
GROUP BY ALL
