-- uses: ch4_points
-- Each point with the step that leads to it, if any.
SELECT *, median(rise / span) OVER (PARTITION BY chamber_id, active_start) AS median_rate,
    rise / span > median_rate + 10 AS is_jump
FROM (
    SELECT *, lag(point_time) OVER curve AS step_start, ch4 - lag(ch4) OVER curve AS rise,
        date_diff('second', step_start, point_time) AS span
    FROM ch4_points
    WINDOW curve AS (PARTITION BY chamber_id, active_start ORDER BY point_time)
)
