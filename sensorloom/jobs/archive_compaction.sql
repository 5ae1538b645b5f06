SELECT coalesce(strftime(ts, '%Y-%m-%d'), 'undated') AS event_day, count(*) AS rows_before,
    count(DISTINCT seq) AS rows_after, min(seq) AS min_seq, max(seq) AS max_seq,
    count(DISTINCT nullif(serial_number, '')) AS sensors
FROM sensor_archive
GROUP BY ALL
