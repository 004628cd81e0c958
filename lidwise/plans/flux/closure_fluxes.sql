-- uses: closure_lines, closure_air
SELECT chamber_id, active_start, active_end, mean_tc, mean_hpa,
    max(slope * k) FILTER (isfinite(slope * k) AND channel = 'ch4') AS ch4_flux,
    max(slope * k) FILTER (isfinite(slope * k) AND channel = 'co2') AS co2_flux,
    max(slope * k) FILTER (isfinite(slope * k) AND channel = 'n2o') AS n2o_flux
FROM closure_air JOIN closure_lines USING (chamber_id, active_start)
GROUP BY ALL
