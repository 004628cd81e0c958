-- uses: session_summary
SELECT * EXCLUDE (session_key, session_number, duration_seconds) FROM session_summary
