-- uses: history
SELECT hive_num,
    (row_number() OVER (PARTITION BY hive_num ORDER BY alarms DESC, serial_number))::INTEGER
        AS alarm_rank,
    serial_number, alarms, alarm_days,
    alarms / sum(alarms) OVER (PARTITION BY hive_num) AS hive_share
FROM (
    SELECT hive_num, serial_number, count(*) AS alarms, count(DISTINCT ts::DATE) AS alarm_days
    FROM history JOIN sensor_meta USING (serial_number)
    WHERE value > 101 AND hive_num IS NOT NULL
    GROUP BY ALL
)
QUALIFY alarm_rank <= 3
