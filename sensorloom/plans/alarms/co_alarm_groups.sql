-- uses: history
WITH RECURSIVE marks AS (
    SELECT DISTINCT hive_num, serial_number, date_trunc('minute', ts) AS minute
    FROM history JOIN sensor_meta USING (serial_number)
    WHERE value > 101
), links AS MATERIALIZED (
    SELECT hive_num, a.serial_number, b.serial_number AS other
    FROM marks a JOIN marks b USING (hive_num, minute)
    WHERE a.serial_number <> b.serial_number
    GROUP BY ALL
    HAVING count(DISTINCT date_trunc('hour', minute)) >= 2
), reached AS (
    SELECT serial_number, serial_number AS member FROM links
    UNION
    SELECT r.serial_number, other FROM reached r JOIN links l ON l.serial_number = member
)
SELECT serial_number, hive_num, links, min(member) AS group_id, count(*) AS group_size
FROM reached
JOIN (SELECT serial_number, hive_num, count(*) AS links FROM links GROUP BY ALL)
    USING (serial_number)
GROUP BY ALL
