-- Every frame with its typed reading.
SELECT *, strftime(ts, '%Y%m%d%H%M') AS time_bucket
FROM (
    SELECT seq, broker_ts, payload, len(fields) AS field_count,
        fields[1] AS edge_id, fields[2] AS serial_number,
        CASE WHEN regexp_full_match(
                fields[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:\d\d){2}(\.\d{1,9})?')
            THEN TRY_CAST(fields[4] AS TIMESTAMP)::TIMESTAMPTZ END AS ts,
        TRY_CAST(regexp_replace(fields[5], '^\s+|\s+$', '', 'g') AS DOUBLE) AS depth,
        TRY_CAST(regexp_replace(fields[6], '^\s+|\s+$', '', 'g') AS DOUBLE) AS value
    FROM (SELECT *, string_split(payload, ';') AS fields FROM sensor_frames)
)
