-- uses: session_summary
SELECT chamber_id, active_start, total_records, active_records FROM session_summary
