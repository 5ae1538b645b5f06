-- uses: accepted_lines
WITH states AS (
    SELECT * FROM sensor_meta
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id, delivered_at), delivered_at AS valid_from FROM accepted_lines
    QUALIFY row_number() OVER (PARTITION BY serial_number, delivered_at ORDER BY line_id DESC) = 1
), changes AS (
    SELECT *, struct_pack(deploy_date, floor, hive_num, latitude, longitude, main_date, manuf_date,
        retired, sensor_type, vendor, wing, lat_long) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY serial_number ORDER BY valid_from NULLS FIRST)
)
SELECT * EXCLUDE (state, valid_from), (row_number() OVER w)::INTEGER AS version, valid_from,
    lead(valid_from) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY serial_number ORDER BY valid_from NULLS FIRST)
