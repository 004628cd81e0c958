SELECT chamber_id, date_trunc('second', reading_time) AS alert_time,
    date_diff('second', lag(alert_time) OVER history, alert_time) AS gap_seconds,
    max(ch4) - lag(max(ch4)) OVER history AS rise_ppb
FROM readings
WHERE chamber_id IS NOT NULL AND reading_time IS NOT NULL AND isfinite(ch4) AND chamber_status <> 0
GROUP BY chamber_id, alert_time
WINDOW history AS (PARTITION BY chamber_id ORDER BY alert_time)
QUALIFY gap_seconds <= 10 AND rise_ppb / gap_seconds > 25
