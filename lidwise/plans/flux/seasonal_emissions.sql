-- uses: ch4_fluxes
SELECT plot_id, count(flux_date) AS measured_days, min(flux_date) AS first_date,
    max(flux_date) AS last_date, 0.01385856 * sum(days_to_next * (flux + next_flux) / 2) AS ch4_kg_ha
FROM plots LEFT JOIN (
    SELECT plot_id, flux_date, avg(ch4_flux) AS flux, lead(flux) OVER season AS next_flux,
        lead(flux_date) OVER season - flux_date AS days_to_next
    FROM ch4_fluxes JOIN plots USING (plot_id)
    WHERE flux_date BETWEEN coalesce(planted_on, flux_date) AND coalesce(harvested_on, flux_date)
    GROUP BY plot_id, flux_date
    WINDOW season AS (PARTITION BY plot_id ORDER BY flux_date)
) USING (plot_id)
GROUP BY plot_id
