SELECT *,
    (row_number() OVER (PARTITION BY serial_number ORDER BY time_bucket DESC))::INTEGER AS recency
FROM sensor_summary
QUALIFY recency <= 10
