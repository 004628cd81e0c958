-- uses: active_periods
SELECT chamber_id, active_start, active_end, session_number FROM active_periods
