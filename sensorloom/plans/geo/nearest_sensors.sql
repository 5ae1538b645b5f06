-- uses: distances
SELECT serial_number,
    (row_number() OVER (PARTITION BY serial_number ORDER BY distance_m, other))::INTEGER
        AS neighbour_rank,
    other AS neighbour_serial, distance_m
FROM distances
WHERE serial_number <> other AND same_type AND both_active AND distance_m <= 1000
QUALIFY neighbour_rank <= 3
