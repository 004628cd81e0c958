-- uses: session_summary
SELECT chamber_id, active_start, session_key, 'Chamber_' || chamber_id || '_all_sessions' AS bundle
FROM session_summary
