-- uses: nearest_sensors, normal_slot_means
SELECT n.*, count(*) AS slots,
    CASE WHEN least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 1e-6
        THEN corr(a.mean, b.mean) END AS correlation
FROM nearest_sensors n
JOIN normal_slot_means a ON a.serial_number = n.serial_number
JOIN normal_slot_means b ON b.serial_number = n.neighbour_serial AND a.slot_start = b.slot_start
GROUP BY ALL
HAVING slots >= 10
