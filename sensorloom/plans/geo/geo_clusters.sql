-- uses: distances
WITH RECURSIVE links AS MATERIALIZED (
    SELECT serial_number, other FROM distances WHERE distance_m <= 50
), reached AS (
    SELECT serial_number, serial_number AS member FROM links
    UNION
    SELECT r.serial_number, other FROM reached r JOIN links l ON l.serial_number = member
)
SELECT r.serial_number, min(member) AS cluster_id, count(*) AS cluster_size,
    count(DISTINCT hive_num) AS hives
FROM reached r JOIN sensor_meta m ON m.serial_number = member
GROUP BY ALL
