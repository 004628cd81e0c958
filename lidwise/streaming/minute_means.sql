SELECT chamber_id, date_trunc('minute', reading_time) AS minute_start, count(*) AS row_count,
    count(*) FILTER (chamber_status <> 0) AS active_rows,
    avg(ch4) FILTER (isfinite(ch4)) AS avg_ch4,
    avg(co2) FILTER (isfinite(co2)) AS avg_co2,
    avg(chamber_tc) FILTER (isfinite(chamber_tc)) AS avg_temp
FROM readings
WHERE chamber_id IS NOT NULL AND loaded_at <= reading_time + INTERVAL 24 HOUR
GROUP BY ALL
