-- uses: closures
SELECT chamber_id, midnight::DATE AS duty_date,
    count(*) FILTER (active_start >= midnight) AS closures_started,
    sum(epoch_us(least(active_end, midnight + INTERVAL 1 DAY))
        - epoch_us(greatest(active_start, midnight))) / 1e6 AS shut_seconds
FROM (
    SELECT *, unnest(generate_series(active_start::DATE, active_end::DATE, INTERVAL 1 DAY)) AS midnight
    FROM closures
)
GROUP BY ALL
