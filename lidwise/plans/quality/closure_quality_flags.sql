-- uses: closure_readings, closure_lines
SELECT chamber_id, active_start, length_seconds, points, r2, temp_range, CASE
    WHEN length_seconds < 60 OR points < 10 THEN 'short'
    WHEN length_seconds > 900 THEN 'long'
    WHEN coalesce(temp_range > 5, true) THEN 'temperature'
    WHEN coalesce(r2 < 0.9, true) THEN 'poor_fit'
    ELSE 'ok'
END AS quality
FROM closure_lines JOIN (
    SELECT chamber_id, active_start, max(elapsed) AS length_seconds,
        max(chamber_tc) FILTER (isfinite(chamber_tc))
        - min(chamber_tc) FILTER (isfinite(chamber_tc)) AS temp_range
    FROM closure_readings
    GROUP BY ALL
) USING (chamber_id, active_start)
WHERE channel = 'ch4'
