SELECT * EXCLUDE (nine), count(*) OVER same AS copies, count(DISTINCT nine) OVER same > 1 AS conflicting
FROM (
    SELECT *, [chamber_status, chamber_tc, ch4, co2, n2o, h2o_li7810, h2o_li7820, ppfd, ps01] AS nine
    FROM readings
    WHERE chamber_id IS NOT NULL AND reading_time IS NOT NULL
)
WINDOW same AS (PARTITION BY chamber_id, reading_time)
QUALIFY row_number() OVER (
    same ORDER BY loaded_at DESC, chamber_status DESC NULLS LAST, chamber_tc DESC NULLS LAST,
        ch4 DESC NULLS LAST, co2 DESC NULLS LAST, n2o DESC NULLS LAST, h2o_li7810 DESC NULLS LAST,
        h2o_li7820 DESC NULLS LAST, ppfd DESC NULLS LAST, ps01 DESC NULLS LAST
) = 1
