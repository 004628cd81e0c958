SELECT chamber_id, channel, min(reading_time) AS first_time, max(reading_time) AS last_time,
    count(*) AS points, point AS stuck_value
FROM (
    SELECT chamber_id, channel, reading_time, min(v) AS point,
        row_number() OVER (PARTITION BY chamber_id, channel ORDER BY reading_time)
        - row_number() OVER (PARTITION BY chamber_id, channel, min(v) ORDER BY reading_time) AS island
    FROM readings UNPIVOT (v FOR channel IN (chamber_tc, ch4, co2, n2o, ps01))
    WHERE chamber_id IS NOT NULL AND reading_time IS NOT NULL AND isfinite(v)
    GROUP BY chamber_id, channel, reading_time
)
GROUP BY chamber_id, channel, point, island
HAVING points >= 10
