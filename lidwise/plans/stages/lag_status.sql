-- uses: ordered_readings
SELECT chamber_id, reading_time, chamber_status,
    lag(chamber_status) OVER (PARTITION BY chamber_id ORDER BY place) AS prev_status
FROM ordered_readings
