-- uses: ordered_readings
SELECT chamber_id, reading_time, chamber_status,
    lead(chamber_status) OVER (PARTITION BY chamber_id ORDER BY place) AS next_status
FROM ordered_readings
