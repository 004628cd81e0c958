-- uses: active_periods
SELECT chamber_id, active_start, active_end, buffer_start, buffer_end FROM active_periods
