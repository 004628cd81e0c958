-- uses: closures
WITH starts AS (
    SELECT analyser_id, chamber_id, active_start,
        lag(active_start) OVER (PARTITION BY analyser_id ORDER BY active_start) AS previous
    FROM closures JOIN chambers USING (chamber_id)
), numbered AS (
    SELECT *, count_if(previous IS NULL OR active_start > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY analyser_id ORDER BY active_start) AS round_no
    FROM starts
), rounds AS (
    SELECT analyser_id, min(active_start) AS round_start, max(active_start) AS last_start,
        list(DISTINCT chamber_id) AS measured
    FROM numbered GROUP BY analyser_id, round_no
)
SELECT chamber_id, round_start, analyser_id, last_start, len(measured) AS chambers_measured,
    CASE
        WHEN EXISTS (
            FROM closures WHERE closures.chamber_id = chambers.chamber_id
                AND round_start BETWEEN active_start AND active_end
        ) THEN 'still_shut'
        WHEN EXISTS (
            FROM readings WHERE readings.chamber_id = chambers.chamber_id AND reading_time
                BETWEEN round_start - INTERVAL 30 MINUTE AND last_start + INTERVAL 30 MINUTE
        ) THEN 'not_shut'
        ELSE 'silent'
    END AS cause
FROM rounds JOIN chambers USING (analyser_id)
WHERE NOT list_contains(measured, chamber_id)
