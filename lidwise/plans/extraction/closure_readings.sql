-- uses: run_readings
SELECT *, (epoch_us(reading_time) - epoch_us(active_start)) / 1e6 AS elapsed
FROM run_readings
WHERE active_end > active_start
