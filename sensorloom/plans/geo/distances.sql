-- Distances between located sensors up to at least a kilometre apart, except those at 0, 0.
-- uses: located
SELECT a.serial_number, b.serial_number AS other,
    2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
        AS distance_m,
    lower(a.sensor_type) = lower(b.sensor_type) AS same_type,
    a.retired IS NOT TRUE AND b.retired IS NOT TRUE AS both_active
FROM located a JOIN located b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
WHERE (a.lat <> 0 OR a.lon <> 0) AND (b.lat <> 0 OR b.lon <> 0)
