-- DuckDB refuses the deviation of NaN, so that case is spelled out.
-- uses: distinct_messages
WITH fresh AS (
    SELECT serial_number, strftime(ts, '%Y%m%d%H%M') AS time_bucket,
        max(depth) AS max_depth, max(value) AS max_value,
        min(depth) AS min_depth, min(value) AS min_value,
        sum(depth) AS sum_depth, sum(value) AS sum_value,
        avg(depth) AS avg_depth, avg(value) AS avg_value,
        avg(depth) AS mean_depth, avg(value) AS mean_value,
        CASE WHEN count(depth) > 1 AND NOT isfinite(sum(depth)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(depth) FILTER (isfinite(depth)) END AS stddev_depth,
        CASE WHEN count(value) > 1 AND NOT isfinite(sum(value)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(value) FILTER (isfinite(value)) END AS stddev_value,
        count(*)::INTEGER AS row_count
    FROM distinct_messages
    GROUP BY ALL
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM sensor_summary ANTI JOIN fresh USING (serial_number, time_bucket)
