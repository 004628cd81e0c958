-- uses: closure_readings
-- The least-squares line of each channel's finite values in each closure.
SELECT chamber_id, active_start, channel, count(y) AS points,
    count(DISTINCT elapsed) FILTER (y IS NOT NULL) AS times,
    CASE WHEN times > 1 THEN if(min(y) = max(y), 0, regr_slope(y, elapsed)) END AS slope,
    CASE WHEN times > 1 THEN regr_intercept(y, elapsed) END AS intercept,
    CASE WHEN times > 1 AND min(y) < max(y) THEN regr_r2(y, elapsed) END AS r2
FROM (
    SELECT *, CASE WHEN isfinite(v) THEN v END AS y
    FROM closure_readings UNPIVOT INCLUDE NULLS (v FOR channel IN (ch4, co2, n2o, chamber_tc, h2o_li7810))
)
GROUP BY chamber_id, active_start, channel
