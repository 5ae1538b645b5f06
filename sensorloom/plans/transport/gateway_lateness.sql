-- uses: distinct_messages
SELECT edge_id, written_at::DATE AS day, count(*) AS messages,
    count(*) FILTER (newest > ts) AS out_of_order, count(*) FILTER (delay > 60) AS late,
    count(*) FILTER (delay < 0) AS ahead, median(delay) AS median_delay, max(delay) AS max_delay
FROM (
    SELECT *, (epoch_us(written_at) - epoch_us(ts)) / 1e6 AS delay,
        max(ts) OVER (PARTITION BY serial_number ORDER BY seq) AS newest
    FROM distinct_messages
)
WHERE edge_id <> ''
GROUP BY ALL
