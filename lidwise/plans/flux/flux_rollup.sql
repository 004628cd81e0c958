-- uses: ch4_fluxes
SELECT (3 - grouping(site_id) - grouping(treatment) - grouping(month_start))::INT AS depth,
    site_id, treatment, month_start, count(*) AS closures, count(DISTINCT chamber_id) AS chamber_count,
    avg(ch4_flux) AS mean_flux, max(ch4_flux) AS max_flux
FROM (SELECT *, date_trunc('month', flux_date)::DATE AS month_start FROM ch4_fluxes)
JOIN plots USING (plot_id)
GROUP BY ROLLUP (site_id, treatment, month_start)
HAVING count(*) > 0
