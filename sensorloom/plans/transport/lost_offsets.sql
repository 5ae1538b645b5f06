SELECT topic_partition, lag(topic_offset) OVER w + 1 AS first_lost, topic_offset - 1 AS last_lost,
    last_lost - first_lost + 1 AS lost, lag(broker_ts) OVER w AS before_ts, broker_ts AS after_ts
FROM sensor_frames
WINDOW w AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY lost > 0
