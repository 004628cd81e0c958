SELECT analyser_id, date_trunc('month', reading_time)::DATE AS month_start, count(*) AS pairs,
    avg(y - x) AS bias, sqrt(avg((y - x) * (y - x))) AS rmse,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS gain,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (SELECT chamber_id, reading_time, h2o_li7810 AS x, h2o_li7820 AS y FROM readings)
JOIN chambers USING (chamber_id)
WHERE reading_time IS NOT NULL AND analyser_id IS NOT NULL
    AND isfinite(x) AND isfinite(y) AND x >= 0 AND y >= 0
GROUP BY ALL
