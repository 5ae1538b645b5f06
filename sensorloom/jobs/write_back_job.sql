WITH spelled AS (
    SELECT *,
        list_transform(
            [max_depth, max_value, min_depth, min_value, sum_depth, sum_value, avg_depth, avg_value,
                mean_depth, mean_value, stddev_depth, stddev_value],
            lambda x: CASE
                WHEN isnan(x) THEN 'NaN'
                WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
                WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
                ELSE regexp_replace(list_filter(
                    list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'E', x)),
                    lambda spelling: spelling::DOUBLE = x)[1], 'E\+?(-?)0*', 'E\1')
            END) AS numbers,
        list_transform([deploy_date, main_date, manuf_date],
            lambda t: regexp_replace(strftime(t, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', '')) AS times
    FROM sensor_full_summary
)
SELECT serial_number, time_bucket, NULL::VARCHAR AS msg_key,
    '[' || array_to_string(list_transform(
        [serial_number, time_bucket] || numbers || [row_count::VARCHAR, times[1], floor::VARCHAR,
            hive_num::VARCHAR, latitude, longitude, times[2], times[3], retired::VARCHAR,
            sensor_type, vendor, wing, lat_long],
        lambda field: coalesce(field, 'null')), ',') || ']' AS message
FROM spelled
