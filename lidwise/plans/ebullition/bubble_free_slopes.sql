-- uses: ch4_steps
SELECT chamber_id, active_start, count(*) OVER closure AS pieces,
    min(point_time) AS piece_start, max(point_time) AS piece_end, count(*) AS points,
    regr_slope(ch4, date_diff('second', active_start, point_time)) AS slope
FROM (
    SELECT *, count(*) FILTER (is_jump) OVER (
        PARTITION BY chamber_id, active_start ORDER BY point_time) AS piece
    FROM ch4_steps
)
GROUP BY chamber_id, active_start, piece
WINDOW closure AS (PARTITION BY chamber_id, active_start)
QUALIFY row_number() OVER (closure ORDER BY points DESC, piece) = 1 AND sum(points) OVER closure > 1
