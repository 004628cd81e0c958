-- uses: closures
SELECT chamber_id, active_start, active_end FROM closures
