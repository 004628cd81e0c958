-- uses: closure_readings
SELECT *, median(gap_seconds) OVER (PARTITION BY chamber_id, active_start) AS usual_seconds
FROM (
    SELECT chamber_id, active_start, reading_time AS gap_start,
        lead(reading_time) OVER (PARTITION BY chamber_id, active_start ORDER BY reading_time) AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM (SELECT DISTINCT chamber_id, active_start, reading_time FROM closure_readings)
)
QUALIFY gap_seconds > 10
