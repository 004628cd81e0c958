-- uses: closure_readings
WITH points AS (
    SELECT chamber_id, active_start, elapsed, avg(ch4) AS ch4
    FROM closure_readings
    WHERE isfinite(ch4)
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT chamber_id, active_start,
        5 * (floor(elapsed / 5)::BIGINT + unnest(range(8))) AS offset_seconds
    FROM points
)
SELECT g.*, CASE WHEN a.elapsed = b.elapsed THEN a.ch4
    ELSE a.ch4 + (b.ch4 - a.ch4) * (offset_seconds - a.elapsed) / (b.elapsed - a.elapsed) END AS ch4
FROM grid AS g
ASOF JOIN points AS a
    ON g.chamber_id = a.chamber_id AND g.active_start = a.active_start AND offset_seconds >= a.elapsed
ASOF JOIN points AS b
    ON g.chamber_id = b.chamber_id AND g.active_start = b.active_start AND offset_seconds <= b.elapsed
WHERE b.elapsed - a.elapsed < 30.0000005
