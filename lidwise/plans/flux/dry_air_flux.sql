-- uses: closure_readings
SELECT chamber_id, active_start, points, k * wet AS wet_flux, k * dry AS dry_flux
FROM (
    SELECT chamber_id, active_start, count(*) AS points,
        100 * avg(ps01) * volume_m3 / nullif(8.314 * (avg(chamber_tc) + 273.15) * area_m2, 0) AS k,
        regr_slope(ch4, elapsed) AS wet,
        (1 - avg(w)) * regr_slope(ch4 / (1 - w), elapsed) AS dry
    FROM (SELECT *, h2o_li7810 / 1000000 AS w FROM closure_readings) JOIN chambers USING (chamber_id)
    WHERE isfinite(ch4) AND isfinite(chamber_tc) AND isfinite(ps01) AND w >= 0 AND w < 1
    GROUP BY chamber_id, active_start, volume_m3, area_m2
    HAVING min(elapsed) < max(elapsed)
)
WHERE isfinite(wet_flux) AND isfinite(dry_flux)
