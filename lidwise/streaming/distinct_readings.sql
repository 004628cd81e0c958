SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at
FROM readings
WHERE chamber_id IS NOT NULL AND reading_time IS NOT NULL
GROUP BY ALL
