-- uses: closure_readings
SELECT *
FROM (
    SELECT chamber_id, active_start, active_start + to_seconds(10 * k) AS window_start,
        count(*) AS points, regr_slope(ch4, elapsed) AS slope, regr_r2(ch4, elapsed) AS r2
    FROM (
        SELECT *, unnest(generate_series(floor(elapsed / 10)::BIGINT - 6, floor(elapsed / 10)::BIGINT)) AS k
        FROM closure_readings
        WHERE isfinite(ch4)
    )
    WHERE k >= 0 AND elapsed <= 10 * k + 60 AND active_start + to_seconds(10 * k + 60) <= active_end
    GROUP BY chamber_id, active_start, k
    HAVING count(DISTINCT reading_time) >= 10 AND min(ch4) < max(ch4)
    QUALIFY r2 >= max(r2) OVER (PARTITION BY chamber_id, active_start) - 1e-9
)
QUALIFY window_start = min(window_start) OVER (PARTITION BY chamber_id, active_start)
