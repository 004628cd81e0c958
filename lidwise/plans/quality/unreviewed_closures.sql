-- uses: closures
-- The closures that a sample for labelling is drawn from.
SELECT chamber_id, active_start, active_end, count(*) OVER (PARTITION BY chamber_id) AS unreviewed
FROM closures AS c
WHERE NOT EXISTS (
    SELECT 1 FROM closure_reviews AS r
    WHERE r.chamber_id = c.chamber_id AND verdict IS NOT NULL
        AND marked_time BETWEEN active_start AND active_end
)
