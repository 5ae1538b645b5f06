-- The registered sensors with usable coordinates.
SELECT *, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
FROM sensor_meta
WHERE regexp_full_match(latitude, '-?\d+(\.\d+)?') AND regexp_full_match(longitude, '-?\d+(\.\d+)?')
    AND abs(lat) <= 90 AND abs(lon) <= 180
