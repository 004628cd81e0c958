SELECT *, CASE
    WHEN trim(line_text, ' ') = '' OR fields[1] = 'TIMESTAMP' THEN 'skipped'
    WHEN len(fields) <> 11 THEN 'bad_shape'
    WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        OR fields[1] LIKE '0000%' OR try_cast(fields[1] AS TIMESTAMP) IS NULL THEN 'bad_time'
    WHEN NOT regexp_full_match(fields[2], '\d{1,18}(\.0)?') THEN 'bad_chamber'
    WHEN NOT list_bool_and([
        regexp_full_match(field, '|(?i:nan)|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        FOR field IN fields[3:11]
    ]) THEN 'bad_value'
    ELSE 'accepted'
END AS outcome
FROM (
    SELECT DISTINCT *, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS fields
    FROM logger_lines
)
