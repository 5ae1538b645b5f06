-- uses: finite_history
SELECT serial_number, ts::DATE AS day, count(*) AS readings,
    quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM finite_history
GROUP BY ALL
