WITH request AS (
    SELECT * FROM slice_requests
    WHERE chamber_id IS NOT NULL AND from_time < to_time
    ORDER BY request_id DESC LIMIT 1
)
SELECT readings.* EXCLUDE (loaded_at), rank() OVER (ORDER BY reading_time) AS time_rank
FROM readings JOIN request
    ON readings.chamber_id = request.chamber_id AND reading_time BETWEEN from_time AND to_time
