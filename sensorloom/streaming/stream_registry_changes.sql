-- uses: meta_load_job, accepted_lines
WITH delivered AS (FROM meta_load_job SEMI JOIN accepted_lines USING (serial_number)),
minutes AS (
    FROM sensor_summary
    UNION
    SELECT COLUMNS('^(serial_number|time_bucket|.*_depth|.*_value|row_count)$')
    FROM sensor_full_summary ANTI JOIN sensor_summary USING (serial_number, time_bucket)
)
FROM minutes JOIN delivered USING (serial_number)
UNION
FROM sensor_full_summary ANTI JOIN delivered USING (serial_number)
