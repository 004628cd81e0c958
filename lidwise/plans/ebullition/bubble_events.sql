-- uses: ch4_steps
SELECT chamber_id, active_start, min(step_start) AS bubble_start, max(point_time) AS bubble_end,
    count(*) AS jumps, sum(rise - median_rate * span) AS excess_ppb
FROM (
    SELECT *, max(point_time) FILTER (is_jump IS NOT TRUE) OVER (
        PARTITION BY chamber_id, active_start ORDER BY point_time) AS last_calm
    FROM ch4_steps
)
WHERE is_jump
GROUP BY chamber_id, active_start, last_calm
