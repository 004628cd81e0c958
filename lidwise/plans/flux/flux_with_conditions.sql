-- uses: ch4_fluxes
SELECT chamber_id, active_start, ch4_flux,
    CASE WHEN measured_at >= active_start - INTERVAL 24 HOUR THEN water_cm END AS water_cm,
    CASE WHEN measured_at >= active_start - INTERVAL 24 HOUR THEN soil_tc END AS soil_tc,
    CASE WHEN observed_at >= active_start - INTERVAL 2 HOUR THEN air_tc END AS air_tc,
    CASE WHEN observed_at >= active_start - INTERVAL 2 HOUR THEN pressure_hpa END AS pressure_hpa,
    flux_date - planted_on AS crop_days
FROM ch4_fluxes AS f LEFT JOIN plots AS p ON p.plot_id = f.plot_id
ASOF LEFT JOIN soil_probes AS s ON s.plot_id = f.plot_id AND active_start >= measured_at
ASOF LEFT JOIN weather AS w ON w.site_id = p.site_id AND active_start >= observed_at
