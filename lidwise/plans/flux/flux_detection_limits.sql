-- uses: closure_readings, closure_lines, closure_air
SELECT chamber_id, active_start, channel AS gas, k * slope AS flux,
    3 * k * sqrt(sum((v - intercept - slope * elapsed) ** 2) / (points - 2) / regr_sxx(v, elapsed))
        AS detection_limit,
    abs(flux) > detection_limit AS is_detected
FROM (FROM closure_readings UNPIVOT (v FOR channel IN (ch4, co2, n2o)))
JOIN closure_lines USING (chamber_id, active_start, channel)
JOIN closure_air USING (chamber_id, active_start)
WHERE isfinite(v) AND r2 < 1 - 1e-9 AND isfinite(k * slope)
GROUP BY chamber_id, active_start, channel, k, slope, points
