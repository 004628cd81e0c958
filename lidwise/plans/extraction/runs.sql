-- uses: run_readings
SELECT chamber_id, run, active_start, active_end, count(*) AS own_readings, max(place) AS last_place
FROM run_readings
GROUP BY ALL
