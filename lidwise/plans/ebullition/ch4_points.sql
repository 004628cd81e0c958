-- uses: closure_readings
SELECT chamber_id, active_start, date_trunc('second', reading_time) AS point_time, avg(ch4) AS ch4
FROM closure_readings
WHERE isfinite(ch4)
GROUP BY ALL
