-- uses: session_rows
SELECT 'Chamber_' || chamber_id || '_all_sessions' AS bundle,
    row_number() OVER (PARTITION BY chamber_id ORDER BY session_number, reading_time) AS row_no,
    chamber_id, session_number, active_start, reading_time
FROM session_rows
