-- uses: closure_lines
SELECT chamber_id, active_start, channel AS gas, points, slope, intercept, r2
FROM closure_lines
WHERE channel IN ('ch4', 'co2', 'n2o')
