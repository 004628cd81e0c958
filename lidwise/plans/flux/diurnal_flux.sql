-- uses: ch4_fluxes
SELECT site_id, hour(active_start)::INT AS hour_of_day, count(*) AS closures,
    avg(ch4_flux) AS mean_flux, median(ch4_flux) AS median_flux,
    mean_flux / nullif(avg(mean_flux) OVER (PARTITION BY site_id), 0) AS ratio_to_day
FROM ch4_fluxes JOIN plots USING (plot_id)
GROUP BY site_id, hour_of_day
