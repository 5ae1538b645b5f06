-- uses: distinct_messages
SELECT 0 AS pk, ts, "count", avg("count") OVER (ORDER BY ts ROWS 4 PRECEDING) AS count_ma
FROM (SELECT date_trunc('minute', ts) AS ts, count(*) AS "count" FROM distinct_messages GROUP BY 1)
