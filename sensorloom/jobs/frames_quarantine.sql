-- uses: decoded
SELECT seq,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN field_count < 4 THEN 'too_short'
        WHEN serial_number = '' THEN 'no_serial'
        WHEN ts IS NULL THEN 'bad_ts'
        WHEN depth IS NULL OR value IS NULL THEN 'bad_measure'
    END AS reason,
    reason <> 'bad_measure' AS rejected, payload
FROM decoded
WHERE reason IS NOT NULL
