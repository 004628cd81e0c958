-- uses: session_summary
SELECT chamber_id, active_start, active_end, duration_seconds, session_number, session_key
FROM session_summary
