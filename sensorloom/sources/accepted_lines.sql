-- The well-formed delivered lines, typed.
WITH split AS (
    SELECT line_id, delivered_at, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
    ) AS f
    FROM meta_csv_lines
    WHERE line_no <> 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){13}')
), typed AS (
    SELECT *,
        list_transform(f, lambda x: CASE
            WHEN regexp_full_match(x, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d{4}')
            THEN try_strptime(x, '%Y-%m-%d %H:%M:%S%z') END) AS times,
        list_transform(f, lambda x: CASE
            WHEN regexp_full_match(x, '[+-]?\d+') THEN TRY_CAST(x AS INTEGER) END) AS numbers,
        CASE lower(f[9]) WHEN 'true' THEN true WHEN 'false' THEN false END AS retired
    FROM split
)
SELECT line_id, delivered_at, f[1] AS serial_number, times[2] AS deploy_date, numbers[3] AS floor,
    numbers[4] AS hive_num, f[5] AS latitude, f[6] AS longitude, times[7] AS main_date,
    times[8] AS manuf_date, retired, f[10] AS sensor_type, f[11] AS vendor, f[12] AS wing,
    f[13] AS lat_long
FROM typed
WHERE f[1] IS NOT NULL
    AND (f[2] IS NULL OR times[2] IS NOT NULL)
    AND (f[3] IS NULL OR numbers[3] IS NOT NULL)
    AND (f[4] IS NULL OR numbers[4] IS NOT NULL)
    AND (f[7] IS NULL OR times[7] IS NOT NULL)
    AND (f[8] IS NULL OR times[8] IS NOT NULL)
    AND (f[9] IS NULL OR retired IS NOT NULL)
