SELECT request_id, r.* EXCLUDE (loaded_at)
FROM slice_requests AS q JOIN readings AS r
    ON r.chamber_id = q.chamber_id AND reading_time BETWEEN from_time AND to_time
