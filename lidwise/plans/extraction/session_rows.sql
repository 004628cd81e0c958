-- uses: active_periods
SELECT r.* EXCLUDE (loaded_at), session_number, active_start, active_end, duration_seconds,
    chamber_status IS DISTINCT FROM 0 AS is_active,
    'Chamber_' || r.chamber_id || '_Session_' || session_number AS session_key
FROM readings AS r JOIN active_periods AS p
    ON r.chamber_id = p.chamber_id AND reading_time BETWEEN buffer_start AND buffer_end
