-- uses: distinct_messages
SELECT serial_number, strftime(instant, '%Y%m%d%H%M') AS time_bucket,
    sum(messages)::BIGINT AS summary_count, count(*) AS detail_count,
    count(*) FILTER (variants > 1) AS conflicts
FROM (
    SELECT serial_number, date_trunc('millisecond', ts) AS instant, count(*) AS messages,
        count(DISTINCT [depth, value]) AS variants
    FROM distinct_messages GROUP BY ALL
)
GROUP BY ALL
HAVING summary_count > detail_count
