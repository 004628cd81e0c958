-- uses: ordered_readings, runs
SELECT r.chamber_id, place AS row_count, reading_time AS last_time, chamber_status AS last_status,
    active_start AS shut_since
FROM ordered_readings AS r
LEFT JOIN runs ON runs.chamber_id = r.chamber_id AND last_place = place
QUALIFY place = max(place) OVER (PARTITION BY r.chamber_id)
