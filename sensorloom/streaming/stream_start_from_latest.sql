SELECT topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(*) AS messages, last_offset - first_offset + 1 - messages AS missing_offsets
FROM sensor_frames
LEFT JOIN (
    SELECT topic_partition, max(topic_offset) AS backlog_end
    FROM sensor_frames WHERE broker_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY ALL
) USING (topic_partition)
WHERE backlog_end IS NULL OR topic_offset > backlog_end
GROUP BY topic_partition
