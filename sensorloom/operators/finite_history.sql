-- The history rows with a finite value, and their ten-minute slot.
-- uses: history
SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS slot_start FROM history WHERE isfinite(value)
