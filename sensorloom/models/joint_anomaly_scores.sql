-- uses: finite_history
WITH usable AS (
    SELECT * FROM finite_history WHERE value <= 101 AND isfinite(depth)
), models AS (
    SELECT serial_number, avg(depth) AS d, avg(value) AS v, var_samp(depth) AS dd,
        var_samp(value) AS vv, covar_samp(depth, value) AS dv
    FROM usable
    GROUP BY serial_number
    HAVING count(*) >= 30 AND min(depth) < max(depth) AND min(value) < max(value)
        AND abs(corr(depth, value)) < 0.9999
)
SELECT serial_number, ts, depth, value,
    (vv * pow(depth - d, 2) - 2 * dv * (depth - d) * (value - v) + dd * pow(value - v, 2))
        / (dd * vv - dv * dv) AS score
FROM usable JOIN models USING (serial_number)
WHERE score > 16
