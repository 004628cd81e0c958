-- uses: closures
WITH shut AS (SELECT * FROM closures JOIN chambers USING (chamber_id))
SELECT analyser_id, a.chamber_id AS chamber_a, a.active_start AS start_a,
    b.chamber_id AS chamber_b, b.active_start AS start_b,
    (epoch_us(least(a.active_end, b.active_end))
        - epoch_us(greatest(a.active_start, b.active_start))) / 1e6 AS overlap_seconds
FROM shut AS a JOIN shut AS b USING (analyser_id)
WHERE a.chamber_id < b.chamber_id AND overlap_seconds > 0
