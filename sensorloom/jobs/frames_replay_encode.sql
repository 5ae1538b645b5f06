SELECT seq, NULL::VARCHAR AS msg_key,
    concat(edge_id, ';', serial_number, ';', floor(epoch_us(ts) / 3600000000)::BIGINT, ';',
        regexp_replace(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', ''), ';',
        array_to_string(list_transform([depth, value], lambda x: CASE
            WHEN x IS NULL THEN ''
            WHEN isnan(x) THEN 'NaN'
            WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
            WHEN x = 0 OR (abs(x) >= 0.001 AND abs(x) < 1e7) THEN x::VARCHAR
            ELSE regexp_replace(list_filter(
                list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'E', x)),
                lambda spelling: spelling::DOUBLE = x)[1], 'E\+?(-?)0*', 'E\1')
        END), ';')) AS payload
FROM (SELECT DISTINCT * FROM sensor_archive)
WHERE NOT contains(concat(edge_id, serial_number), ';')
