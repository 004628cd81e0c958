SELECT reading_time::DATE AS reading_date, chamber_id, count(*) AS row_count,
    count(*) FILTER (chamber_status <> 0) AS active_rows,
    min(reading_time) AS first_time, max(reading_time) AS last_time
FROM readings
WHERE chamber_id IS NOT NULL AND reading_time IS NOT NULL
GROUP BY ALL
