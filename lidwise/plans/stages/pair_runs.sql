-- uses: runs
SELECT chamber_id, active_start, active_end FROM runs
