SELECT * EXCLUDE (loaded_at), row_number() OVER (
    PARTITION BY chamber_id
    ORDER BY reading_time, chamber_status NULLS FIRST, chamber_tc NULLS FIRST, ch4 NULLS FIRST,
        co2 NULLS FIRST, n2o NULLS FIRST, h2o_li7810 NULLS FIRST, h2o_li7820 NULLS FIRST,
        ppfd NULLS FIRST, ps01 NULLS FIRST
) - 1 AS position
FROM readings
WHERE chamber_id IS NOT NULL AND reading_time IS NOT NULL
