SELECT chamber_id, channel,
    count(*) FILTER (v IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(v)) AS non_finite_count,
    count(*) FILTER (v = -9999) AS no_signal_count,
    count(good) AS good_count,
    min(good) AS min_value, max(good) AS max_value, avg(good) AS mean_value, stddev_samp(good) AS sd_value
FROM (
    SELECT *, CASE WHEN isfinite(v) AND v <> -9999 THEN v END AS good
    FROM readings UNPIVOT INCLUDE NULLS (
        v FOR channel IN (chamber_status, chamber_tc, ch4, co2, n2o, h2o_li7810, h2o_li7820, ppfd, ps01))
)
WHERE chamber_id IS NOT NULL
GROUP BY ALL
