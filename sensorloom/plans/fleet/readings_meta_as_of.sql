-- uses: distinct_messages, accepted_lines
SELECT seq, m.serial_number, ts, value, hive_num, floor, wing, retired,
    coalesce(origin, 'none') AS meta_source
FROM distinct_messages m
LEFT JOIN (
    SELECT *, 'csv' AS origin FROM accepted_lines
    UNION ALL BY NAME
    SELECT *, 'stored' AS origin FROM sensor_meta
) s ON m.serial_number = s.serial_number AND (delivered_at IS NULL OR delivered_at <= ts)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY delivered_at DESC NULLS LAST, line_id DESC) = 1
