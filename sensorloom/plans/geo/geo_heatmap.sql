-- uses: finite_history, located
SELECT floor(4 * lat)::INTEGER AS cell_lat, floor(4 * lon)::INTEGER AS cell_lon, ts::DATE AS day,
    count(DISTINCT serial_number) AS sensors, count(*) AS readings,
    count(*) FILTER (value > 101) AS alarms, avg(value) AS avg_value
FROM finite_history JOIN located USING (serial_number)
GROUP BY ALL
