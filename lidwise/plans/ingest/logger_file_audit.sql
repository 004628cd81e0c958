-- uses: checked_lines
SELECT file_id, count(*) AS line_count,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
    count(*) FILTER (outcome = 'bad_time') AS bad_time,
    count(*) FILTER (outcome = 'bad_chamber') AS bad_chamber,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    min(try_cast(fields[1] AS TIMESTAMP)) FILTER (outcome = 'accepted') AS first_time,
    max(try_cast(fields[1] AS TIMESTAMP)) FILTER (outcome = 'accepted') AS last_time
FROM checked_lines
GROUP BY file_id
