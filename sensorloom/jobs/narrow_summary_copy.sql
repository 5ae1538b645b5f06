SELECT * EXCLUDE (avg_depth, avg_value, mean_depth, mean_value, stddev_depth, stddev_value)
FROM sensor_full_summary
