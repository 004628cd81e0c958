-- uses: active_periods
SELECT chamber_id, active_start, active_end, duration_seconds FROM active_periods
