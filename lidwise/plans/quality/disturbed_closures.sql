-- uses: closures
SELECT chamber_id, active_start, plot_id, count(*) OVER closure AS entries,
    entry_id AS first_entry_id, lower(trim(activity, ' ')) AS activity, remark
FROM closures JOIN chambers USING (chamber_id) JOIN field_log USING (plot_id)
WHERE started_at <= active_end
    AND active_start <= if(ended_at > started_at, ended_at, started_at) + INTERVAL 30 MINUTE
WINDOW closure AS (PARTITION BY chamber_id, active_start)
QUALIFY row_number() OVER (closure ORDER BY started_at, entry_id) = 1
