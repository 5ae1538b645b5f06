-- uses: finite_history
WITH splits AS (
    SELECT serial_number, count(*) OVER whole AS readings, ts AS shift_ts,
        avg(value) OVER earlier AS avg_before, avg(value) OVER later AS avg_after,
        1 - (var_pop(value) OVER earlier * count(*) OVER earlier
            + var_pop(value) OVER later * count(*) OVER later)
            / (var_pop(value) OVER whole * readings) AS explained
    FROM finite_history
    WHERE value <= 101
    WINDOW whole AS (PARTITION BY serial_number),
        earlier AS (whole ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (whole ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 10 AND count(*) OVER later >= 10
        AND min(value) OVER whole < max(value) OVER whole
)
SELECT * FROM splits
QUALIFY row_number() OVER (
    PARTITION BY serial_number ORDER BY round(explained, 12) DESC, shift_ts
) = 1
