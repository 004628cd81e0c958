-- uses: ordered_readings
SELECT chamber_id, reading_time, chamber_status,
    lag(chamber_status) OVER history AS prev_status,
    lead(chamber_status) OVER history AS next_status,
    coalesce(prev_status, 0) = 0 AS is_start,
    coalesce(next_status, 0) = 0 AS is_end
FROM ordered_readings
WINDOW history AS (PARTITION BY chamber_id ORDER BY place)
QUALIFY chamber_status <> 0 AND (is_start OR is_end)
