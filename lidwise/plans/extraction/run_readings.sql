-- uses: ordered_readings
-- Active readings. Within a run, the place among all readings and among active ones rise together.
SELECT *, min(reading_time) OVER whole_run AS active_start, max(reading_time) OVER whole_run AS active_end
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY chamber_id ORDER BY place) AS run
    FROM ordered_readings
    WHERE chamber_status <> 0
)
WINDOW whole_run AS (PARTITION BY chamber_id, run)
