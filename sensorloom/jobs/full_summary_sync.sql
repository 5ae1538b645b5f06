WITH sides AS (
    SELECT is_fresh, serial_number, time_bucket,
        struct_pack(max_depth, max_value, min_depth, min_value, sum_depth, sum_value, avg_depth,
            avg_value, mean_depth, mean_value, stddev_depth, stddev_value, row_count) AS totals,
        struct_pack(deploy_date, floor, hive_num, latitude, longitude, main_date, manuf_date,
            retired, sensor_type, vendor, wing, lat_long) AS meta
    FROM (
        SELECT true AS is_fresh, * FROM sensor_summary JOIN sensor_meta USING (serial_number)
        UNION ALL
        SELECT false, * FROM sensor_full_summary
    )
)
SELECT serial_number, time_bucket,
    CASE WHEN s.is_fresh IS NULL THEN 'insert' WHEN f.is_fresh IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    CASE WHEN action = 'update' THEN f.totals IS DISTINCT FROM s.totals END AS totals_changed,
    CASE WHEN action = 'update' THEN f.meta IS DISTINCT FROM s.meta END AS meta_changed
FROM (SELECT * FROM sides WHERE is_fresh) f
FULL JOIN (SELECT * FROM sides WHERE NOT is_fresh) s USING (serial_number, time_bucket)
WHERE action <> 'update' OR totals_changed OR meta_changed
