-- uses: logger_readings
SELECT chamber_id, active_start, active_end, count(*) AS total_records
FROM (
    SELECT chamber_id, min(reading_time) AS active_start, max(reading_time) AS active_end
    FROM (
        SELECT *, count(*) FILTER (coalesce(chamber_status, 0) = 0) OVER (
            PARTITION BY chamber_id ORDER BY reading_time, chamber_status NULLS FIRST) AS idle_so_far
        FROM logger_readings
    )
    WHERE chamber_status <> 0
    GROUP BY chamber_id, idle_so_far
    HAVING active_end > active_start
) JOIN logger_readings USING (chamber_id)
WHERE reading_time BETWEEN active_start - INTERVAL 5 SECOND AND active_end + INTERVAL 5 SECOND
GROUP BY ALL
