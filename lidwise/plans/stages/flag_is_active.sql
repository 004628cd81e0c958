SELECT * EXCLUDE (loaded_at), chamber_status IS DISTINCT FROM 0 AS is_active FROM readings
