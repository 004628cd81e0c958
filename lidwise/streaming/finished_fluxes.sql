-- uses: finished_periods, closure_lines, ch4_fluxes
SELECT chamber_id, active_start, active_end, points, ch4_flux
FROM finished_periods
JOIN ch4_fluxes USING (chamber_id, active_start)
JOIN closure_lines USING (chamber_id, active_start)
WHERE channel = 'ch4'
