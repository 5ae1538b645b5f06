-- The last write of every sensor and millisecond.
-- uses: distinct_messages
SELECT *
FROM (SELECT * REPLACE (date_trunc('millisecond', ts) AS ts) FROM distinct_messages)
QUALIFY row_number() OVER (PARTITION BY serial_number, ts ORDER BY seq DESC) = 1
