-- uses: checked_lines
SELECT file_id, line_no,
    try_cast(fields[1] AS TIMESTAMP) AS reading_time,
    try_cast(split_part(fields[2], '.', 1) AS BIGINT) AS chamber_id,
    try_cast(fields[3] AS DOUBLE) AS chamber_status,
    try_cast(fields[4] AS DOUBLE) AS chamber_tc,
    try_cast(fields[5] AS DOUBLE) AS ch4,
    try_cast(fields[6] AS DOUBLE) AS co2,
    try_cast(fields[7] AS DOUBLE) AS n2o,
    try_cast(fields[8] AS DOUBLE) AS h2o_li7810,
    try_cast(fields[9] AS DOUBLE) AS h2o_li7820,
    try_cast(fields[10] AS DOUBLE) AS ppfd,
    try_cast(fields[11] AS DOUBLE) AS ps01
FROM checked_lines
WHERE outcome = 'accepted'
