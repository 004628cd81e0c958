SELECT chamber_id, reading_time, ch4, list_median(nearby) AS local_median,
    list_median([abs(other - list_median(nearby)) FOR other IN nearby]) AS local_mad
FROM (
    SELECT chamber_id, reading_time, max(ch4) AS ch4, list(max(ch4)) OVER (
        PARTITION BY chamber_id ORDER BY reading_time
        RANGE BETWEEN INTERVAL 10 SECOND PRECEDING AND INTERVAL 10 SECOND FOLLOWING) AS nearby
    FROM readings
    WHERE chamber_id IS NOT NULL AND reading_time IS NOT NULL AND isfinite(ch4)
    GROUP BY chamber_id, reading_time
)
WHERE len(nearby) >= 5 AND abs(ch4 - local_median) > greatest(50, 6 * local_mad)
