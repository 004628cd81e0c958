-- uses: session_rows
SELECT * EXCLUDE (session_number, duration_seconds, is_active, session_key) FROM session_rows
