-- uses: closure_fluxes
SELECT p.plot_id, harvested_on - planted_on AS season_days,
    avg(ch4_flux) * season_days * 0.01385856 AS ch4_kg_ha,
    avg(n2o_flux) * season_days * 0.03802464 AS n2o_kg_ha,
    27 * ch4_kg_ha + 273 * n2o_kg_ha AS co2e_kg_ha,
    CASE WHEN isfinite(yield_t_ha) AND yield_t_ha > 0 THEN co2e_kg_ha / yield_t_ha END AS co2e_kg_t
FROM plots AS p LEFT JOIN (SELECT * FROM closure_fluxes JOIN chambers USING (chamber_id)) AS f
    ON f.plot_id = p.plot_id AND active_start::DATE BETWEEN planted_on AND harvested_on
WHERE harvested_on > planted_on
GROUP BY p.plot_id, planted_on, harvested_on, yield_t_ha
