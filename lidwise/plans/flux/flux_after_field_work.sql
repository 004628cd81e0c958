-- uses: ch4_fluxes
SELECT activity, days_since, count(*) AS closures, count(DISTINCT plot_id) AS plot_count,
    avg(ch4_flux) AS mean_flux
FROM (
    SELECT chamber_id, active_start, plot_id, ch4_flux, lower(trim(activity, ' ')) AS activity,
        min((epoch_us(active_start) - epoch_us(started_at)) // 86400000000)::INT AS days_since
    FROM ch4_fluxes JOIN field_log USING (plot_id)
    WHERE started_at <= active_start
    GROUP BY ALL
)
WHERE activity IN ('drain', 'flood', 'fertilise') AND days_since <= 20
GROUP BY ALL
