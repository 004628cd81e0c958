-- uses: session_rows
SELECT chamber_id, reading_time, session_number, active_start, active_end, duration_seconds
FROM session_rows
