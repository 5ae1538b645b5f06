SELECT left(time_bucket, 8) AS day,
    CASE grouping(hive_num, floor, wing)
        WHEN 7 THEN 'fleet' WHEN 3 THEN 'hive' WHEN 1 THEN 'floor' ELSE 'wing' END AS level,
    hive_num, floor, wing, count(DISTINCT serial_number) AS sensors,
    sum(coalesce(row_count, 0))::BIGINT AS readings,
    count(*) FILTER (max_value > 101) AS alarm_minutes,
    max(max_value) FILTER (isfinite(max_value)) AS max_value
FROM sensor_full_summary
GROUP BY day, ROLLUP (hive_num, floor, wing)
