WITH checks AS (
    SELECT analyser_id, gas, epoch_us(checked_at) AS us, arg_max(certified / measured, check_id) AS factor
    FROM span_checks
    WHERE isfinite(certified) AND isfinite(measured) AND certified > 0 AND measured > 0
    GROUP BY ALL
), asked AS (
    SELECT *, epoch_us(reading_time) AS us, unnest(['ch4', 'co2', 'n2o']) AS gas
    FROM (SELECT DISTINCT chamber_id, reading_time FROM readings) LEFT JOIN chambers USING (chamber_id)
), factors AS (
    SELECT chamber_id, reading_time, list(
        coalesce(a.factor + (b.factor - a.factor) * (r.us - a.us) / (b.us - a.us), a.factor, b.factor, 1)
        ORDER BY r.gas
    ) AS factor
    FROM asked AS r
    ASOF LEFT JOIN checks AS a ON r.analyser_id = a.analyser_id AND r.gas = a.gas AND r.us >= a.us
    ASOF LEFT JOIN checks AS b ON r.analyser_id = b.analyser_id AND r.gas = b.gas AND r.us < b.us
    GROUP BY ALL
)
SELECT chamber_id, reading_time, ch4 * factor[1] AS ch4, co2 * factor[2] AS co2, n2o * factor[3] AS n2o,
    factor[1] AS ch4_factor
FROM readings JOIN factors USING (chamber_id, reading_time)
