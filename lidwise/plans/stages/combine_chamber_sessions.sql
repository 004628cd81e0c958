-- uses: session_rows
SELECT 'Chamber_' || chamber_id || '_all_sessions' AS bundle, * EXCLUDE (session_key)
FROM session_rows
