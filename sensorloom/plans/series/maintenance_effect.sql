-- uses: finite_history
SELECT serial_number, main_date,
    count(*) FILTER (ts < main_date) AS readings_before,
    count(*) FILTER (ts < main_date AND value > 101) AS alarms_before,
    avg(value) FILTER (ts < main_date AND value <= 101) AS normal_avg_before,
    count(*) FILTER (ts >= main_date) AS readings_after,
    count(*) FILTER (ts >= main_date AND value > 101) AS alarms_after,
    avg(value) FILTER (ts >= main_date AND value <= 101) AS normal_avg_after
FROM finite_history JOIN sensor_meta USING (serial_number)
WHERE ts >= main_date - INTERVAL 48 HOUR AND ts < main_date + INTERVAL 48 HOUR
GROUP BY serial_number, main_date
HAVING readings_before > 0 AND readings_after > 0
