WITH minutes AS (
    SELECT *, CASE WHEN avg_value IS NOT NULL AND row_count > 0 THEN row_count END AS n,
        unnest(['hour', 'day']) AS grain, left(time_bucket, unnest([10, 8])) AS period
    FROM sensor_summary
), means AS (
    SELECT serial_number, grain, period, sum(n * avg_value) / sum(n) AS mean
    FROM minutes GROUP BY ALL
)
SELECT serial_number, grain, period, count(*) AS minutes, sum(row_count)::BIGINT AS row_count,
    min(min_depth) AS min_depth, max(max_depth) AS max_depth, sum(sum_depth) AS sum_depth,
    min(min_value) AS min_value, max(max_value) AS max_value, sum(sum_value) AS sum_value,
    any_value(mean) AS avg_value,
    CASE WHEN sum(n) > 1 THEN pow(
        sum((n - 1) * pow(coalesce(stddev_value, 0), 2) + n * pow(avg_value - mean, 2))
            / (sum(n) - 1), 0.5) END AS stddev_value
FROM minutes JOIN means USING (serial_number, grain, period)
GROUP BY serial_number, grain, period
