SELECT * EXCLUDE (loaded_at) FROM readings WHERE chamber_status <> 0
