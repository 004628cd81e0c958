-- uses: ordered_readings, closures
SELECT c.chamber_id, active_start, active_end,
    date_diff('second', active_start, active_end) AS duration_seconds,
    own_readings AS closure_readings
FROM closures AS c
JOIN ordered_readings AS idle ON idle.chamber_id = c.chamber_id AND idle.place = c.last_place + 1
