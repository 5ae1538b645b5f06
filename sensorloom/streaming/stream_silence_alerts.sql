-- uses: decoded
SELECT serial_number, broker_ts AS last_seen, broker_ts + INTERVAL 6 HOUR AS alert_at,
    lead(broker_ts) OVER (PARTITION BY serial_number ORDER BY broker_ts) AS resumed_at
FROM decoded
WHERE serial_number <> ''
QUALIFY coalesce(resumed_at, (SELECT max(broker_ts) FROM sensor_frames)) > alert_at
