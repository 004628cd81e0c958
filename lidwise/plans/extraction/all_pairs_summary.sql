-- uses: active_periods_all_pairs
SELECT 'Chamber_' || chamber_id || '_Session_' || session_number AS session_key,
    chamber_id, session_number, active_start, active_end, duration_seconds,
    count(*) AS total_records,
    count(*) FILTER (chamber_status IS DISTINCT FROM 0) AS active_records,
    avg(ch4) FILTER (NOT isnan(ch4)) AS avg_ch4,
    avg(co2) FILTER (NOT isnan(co2)) AS avg_co2,
    avg(chamber_tc) FILTER (NOT isnan(chamber_tc)) AS avg_temp,
    min(reading_time) AS min_timestamp,
    max(reading_time) AS max_timestamp
FROM active_periods_all_pairs JOIN readings USING (chamber_id)
WHERE reading_time BETWEEN active_start - INTERVAL 5 SECOND AND active_end + INTERVAL 5 SECOND
GROUP BY chamber_id, session_number, active_start, active_end, duration_seconds
