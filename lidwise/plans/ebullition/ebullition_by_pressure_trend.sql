-- uses: ch4_steps
WITH pressure AS (SELECT DISTINCT site_id, observed_at, pressure_hpa AS hpa FROM weather)
SELECT p.site_id, CASE
    WHEN (isfinite(a.hpa) AND isfinite(b.hpa)) IS NOT TRUE THEN 'unknown'
    WHEN b.hpa < a.hpa THEN 'falling'
    WHEN b.hpa > a.hpa THEN 'rising'
    ELSE 'steady'
END AS trend, count(*) AS closures, count(*) FILTER (bubbles) AS bubbling,
    avg(bubbles::INT) AS bubbling_share
FROM (SELECT chamber_id, active_start, bool_or(is_jump) AS bubbles FROM ch4_steps GROUP BY ALL)
JOIN chambers USING (chamber_id) JOIN plots AS p USING (plot_id)
LEFT JOIN pressure AS a
    ON a.site_id = p.site_id AND a.observed_at = date_trunc('hour', active_start) - INTERVAL 3 HOUR
LEFT JOIN pressure AS b ON b.site_id = p.site_id AND b.observed_at = date_trunc('hour', active_start)
WHERE bubbles IS NOT NULL
GROUP BY p.site_id, trend
