-- uses: closures, fixed_readings
SELECT chamber_id, active_start,
    CASE WHEN earlier.active_end IS NULL THEN 'added' WHEN new_end IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    earlier.active_end AS old_end, own_readings AS old_readings, new_end, new_readings
FROM closures AS earlier FULL JOIN (
    SELECT chamber_id, min(reading_time) AS active_start, max(reading_time) AS new_end,
        count(*) AS new_readings
    FROM (
        SELECT *, count(*) FILTER (coalesce(chamber_status, 0) = 0) OVER (
            PARTITION BY chamber_id ORDER BY reading_time, chamber_status NULLS FIRST) AS idle_so_far
        FROM fixed_readings
        WHERE chamber_id IS NOT NULL AND reading_time IS NOT NULL
    )
    WHERE chamber_status <> 0
    GROUP BY chamber_id, idle_so_far
    HAVING new_end > active_start
) USING (chamber_id, active_start)
WHERE earlier.active_end IS DISTINCT FROM new_end OR own_readings <> new_readings
