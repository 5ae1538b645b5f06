-- Each sensor's mean normal value per ten-minute slot.
-- uses: finite_history
SELECT serial_number, slot_start, avg(value) AS mean FROM finite_history WHERE value <= 101
GROUP BY ALL
