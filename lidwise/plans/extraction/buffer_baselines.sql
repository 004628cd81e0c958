-- uses: session_rows
SELECT chamber_id, active_start,
    count(*) FILTER (isfinite(ch4) AND reading_time < active_start) AS before_points,
    avg(ch4) FILTER (isfinite(ch4) AND reading_time < active_start) AS ch4_before,
    count(*) FILTER (isfinite(ch4) AND reading_time > active_end) AS after_points,
    avg(ch4) FILTER (isfinite(ch4) AND reading_time > active_end) AS ch4_after,
    lag(ch4_after) OVER history AS previous_after,
    (epoch_us(active_start) - epoch_us(lag(active_end) OVER history)) / 1e6 AS vented_seconds
FROM session_rows
GROUP BY chamber_id, active_start, active_end
WINDOW history AS (PARTITION BY chamber_id ORDER BY active_start)
