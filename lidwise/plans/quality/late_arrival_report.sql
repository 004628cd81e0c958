SELECT chamber_id, loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (delay > 86400) AS late_rows,
    count(*) FILTER (overtaken_at < loaded_at) AS out_of_order_rows,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(loaded_at) - epoch_us(reading_time)) / 1e6 AS delay,
        min(loaded_at) OVER (
            PARTITION BY chamber_id ORDER BY epoch_us(reading_time)
            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at
    FROM readings
    WHERE chamber_id IS NOT NULL AND reading_time IS NOT NULL
)
GROUP BY ALL
