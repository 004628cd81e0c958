-- uses: ch4_steps, closures
WITH reviewed AS (
    SELECT score, label = 'bubble' AS is_bubble
    FROM (
        SELECT chamber_id, active_start, round(max(rise / span - median_rate), 6) AS score
        FROM ch4_steps
        WHERE rise IS NOT NULL
        GROUP BY ALL
    ) JOIN (
        SELECT chamber_id, active_start, arg_max(lower(trim(verdict, ' ')), review_id) AS label
        FROM closures JOIN closure_reviews USING (chamber_id)
        WHERE marked_time BETWEEN active_start AND active_end
            AND lower(trim(verdict, ' ')) IN ('clean', 'bubble', 'leak', 'noisy')
        GROUP BY ALL
    ) USING (chamber_id, active_start)
), outcomes AS (
    SELECT threshold,
        count(*) FILTER (score > threshold AND is_bubble) AS hits,
        count(*) FILTER (score > threshold AND NOT is_bubble) AS false_alarms,
        count(*) FILTER (score <= threshold AND is_bubble) AS misses,
        coalesce(2 * hits / nullif(2 * hits + false_alarms + misses, 0), 0) AS f1
    FROM (SELECT ceil(score)::BIGINT AS threshold FROM reviewed UNION SELECT 0 UNION SELECT 10)
    LEFT JOIN reviewed ON true
    GROUP BY threshold
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best FROM outcomes
