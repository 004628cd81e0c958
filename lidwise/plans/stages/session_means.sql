-- uses: session_summary
SELECT chamber_id, active_start, avg_ch4, avg_co2, avg_temp FROM session_summary
