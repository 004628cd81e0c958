-- uses: closure_fluxes
SELECT chamber_id, active_start, plot_id, active_start::DATE AS flux_date, ch4_flux
FROM closure_fluxes JOIN chambers USING (chamber_id)
WHERE ch4_flux IS NOT NULL
