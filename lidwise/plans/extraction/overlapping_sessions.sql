-- uses: active_periods
SELECT a.chamber_id, a.active_start AS earlier_start, b.active_start AS later_start,
    (epoch_us(b.active_start) - epoch_us(a.active_end)) / 1e6 AS gap_seconds,
    count(r.reading_time) AS shared_records
FROM active_periods AS a
JOIN active_periods AS b ON a.chamber_id = b.chamber_id
    AND a.active_start < b.active_start AND b.buffer_start <= a.buffer_end
LEFT JOIN readings AS r ON r.chamber_id = a.chamber_id
    AND reading_time BETWEEN a.buffer_start AND a.buffer_end
    AND reading_time BETWEEN b.buffer_start AND b.buffer_end
GROUP BY ALL
