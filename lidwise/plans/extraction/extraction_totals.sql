-- uses: active_periods, session_rows
SELECT count(*) AS input_rows,
    count(*) FILTER (dropped) AS dropped_rows,
    (SELECT count(*) FROM active_periods) AS sessions,
    (SELECT count(DISTINCT chamber_id) FROM active_periods) AS chamber_count,
    (SELECT count(*) FROM session_rows) AS session_records,
    count(*) FILTER (used) AS used_rows,
    count(*) FILTER (NOT used AND NOT dropped) AS unused_rows
FROM (
    SELECT chamber_id IS NULL OR reading_time IS NULL AS dropped,
        EXISTS (
            SELECT 1 FROM active_periods AS p
            WHERE p.chamber_id = r.chamber_id AND r.reading_time BETWEEN buffer_start AND buffer_end
        ) AS used
    FROM readings AS r
)
