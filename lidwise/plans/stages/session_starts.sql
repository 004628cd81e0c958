-- uses: status_edges
SELECT chamber_id, reading_time AS active_start FROM status_edges WHERE is_start
