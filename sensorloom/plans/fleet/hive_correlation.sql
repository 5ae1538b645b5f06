-- uses: normal_slot_means
WITH swings AS (
    SELECT hive_num, serial_number, slot_start,
        mean - avg(mean) OVER (PARTITION BY serial_number) AS swing
    FROM normal_slot_means JOIN sensor_meta USING (serial_number)
)
SELECT serial_number, hive_num, count(*) AS slots,
    CASE WHEN least(max(own) - min(own), max(theirs) - min(theirs)) >= 1e-6
        THEN corr(own, theirs) END AS correlation
FROM (
    SELECT a.serial_number, hive_num, slot_start, a.swing AS own, avg(b.swing) AS theirs
    FROM swings a JOIN swings b USING (hive_num, slot_start)
    WHERE a.serial_number <> b.serial_number
    GROUP BY ALL
)
GROUP BY serial_number, hive_num
HAVING slots >= 10
