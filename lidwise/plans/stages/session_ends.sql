-- uses: status_edges
SELECT chamber_id, reading_time AS active_end FROM status_edges WHERE is_end
