-- uses: distinct_messages
SELECT serial_number, finding, count(ts) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT serial_number, 'unknown' AS finding, ts
    FROM distinct_messages ANTI JOIN sensor_meta USING (serial_number)
    UNION ALL
    SELECT serial_number, 'never_reported', NULL
    FROM sensor_meta ANTI JOIN distinct_messages USING (serial_number) WHERE retired IS NOT TRUE
    UNION ALL
    SELECT serial_number, 'retired_reporting', ts
    FROM distinct_messages JOIN sensor_meta USING (serial_number) WHERE retired
    UNION ALL
    SELECT serial_number, 'before_deploy', ts
    FROM distinct_messages JOIN sensor_meta USING (serial_number) WHERE ts < deploy_date
)
GROUP BY ALL
