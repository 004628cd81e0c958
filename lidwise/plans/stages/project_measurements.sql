SELECT * EXCLUDE (loaded_at) FROM readings
