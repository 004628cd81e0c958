-- uses: session_summary
SELECT chamber_id, active_start, min_timestamp, max_timestamp FROM session_summary
