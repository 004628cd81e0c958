-- uses: ch4_fluxes
SELECT chamber_id, active_start, plot_id, ch4_flux, q3 + 1.5 * (q3 - q1) AS threshold,
    ch4_flux / emitted AS plot_share
FROM ch4_fluxes JOIN (
    SELECT plot_id, quantile_cont(ch4_flux, 0.25) AS q1, quantile_cont(ch4_flux, 0.75) AS q3,
        sum(ch4_flux) FILTER (ch4_flux > 0) AS emitted
    FROM ch4_fluxes
    GROUP BY plot_id
) USING (plot_id)
WHERE ch4_flux > 0 AND ch4_flux > threshold
