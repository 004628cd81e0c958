-- uses: ch4_fluxes
-- Each treated plot's mean flux.
SELECT site_id, treatment, plot_id, avg(ch4_flux) AS flux
FROM ch4_fluxes JOIN plots USING (plot_id)
WHERE treatment IS NOT NULL
GROUP BY ALL
