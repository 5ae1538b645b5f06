-- uses: accepted_lines
SELECT * EXCLUDE (line_id, delivered_at)
FROM (SELECT * FROM sensor_meta UNION ALL BY NAME SELECT * FROM accepted_lines)
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY line_id DESC NULLS LAST) = 1
