-- uses: closure_readings
SELECT chamber_id, active_start,
    [(m - list_min(means)) / (list_max(means) - list_min(means)) FOR m IN means] AS shape
FROM (
    SELECT chamber_id, active_start, list(mean ORDER BY bin) AS means
    FROM (
        SELECT chamber_id, active_start, avg(ch4) AS mean,
            least(7, 8 * (epoch_us(reading_time) - epoch_us(active_start))
                // (epoch_us(active_end) - epoch_us(active_start))) AS bin
        FROM closure_readings
        WHERE isfinite(ch4)
        GROUP BY ALL
    )
    GROUP BY ALL
    HAVING count(*) = 8 AND max(mean) - min(mean) > 1
)
