-- uses: closures
SELECT chamber_id, active_start, active_end,
    date_diff('second', active_start, active_end) AS duration_seconds,
    row_number() OVER (ORDER BY chamber_id, active_start) AS session_number,
    active_start - INTERVAL 5 SECOND AS buffer_start,
    active_end + INTERVAL 5 SECOND AS buffer_end
FROM closures
