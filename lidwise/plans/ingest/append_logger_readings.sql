-- uses: logger_readings
SELECT chamber_id,
    coalesce(stored.n, 0) AS rows_before,
    coalesce(fresh.n, 0) AS inserted,
    coalesce(delivered.n, 0) - inserted AS already_known,
    rows_before + inserted AS rows_after
FROM (SELECT chamber_id, count(*) AS n FROM readings WHERE chamber_id IS NOT NULL GROUP BY 1) AS stored
FULL JOIN (SELECT chamber_id, count(*) AS n FROM logger_readings GROUP BY 1) AS delivered
    USING (chamber_id)
LEFT JOIN (
    SELECT chamber_id, count(DISTINCT reading_time) AS n
    FROM logger_readings ANTI JOIN readings USING (chamber_id, reading_time)
    GROUP BY 1
) AS fresh USING (chamber_id)
