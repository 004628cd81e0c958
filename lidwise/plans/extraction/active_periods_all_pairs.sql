-- uses: runs
SELECT chamber_id, opening.active_start, closing.active_end,
    date_diff('second', opening.active_start, closing.active_end) AS duration_seconds,
    row_number() OVER (ORDER BY chamber_id, opening.active_start, closing.active_end) AS session_number
FROM runs AS opening JOIN runs AS closing USING (chamber_id)
WHERE closing.active_end > opening.active_start
