-- uses: closure_readings
-- The air under each closure's lid, and the factor k that turns a slope into a flux.
SELECT chamber_id, active_start, active_end, plot_id,
    avg(chamber_tc) FILTER (isfinite(chamber_tc)) AS mean_tc,
    avg(ps01) FILTER (isfinite(ps01)) AS mean_hpa,
    avg(ppfd) FILTER (isfinite(ppfd) AND ppfd >= 0) AS mean_light,
    100 * mean_hpa * volume_m3 / nullif(8.314 * (mean_tc + 273.15) * area_m2, 0) AS k
FROM closure_readings LEFT JOIN chambers USING (chamber_id)
GROUP BY chamber_id, active_start, active_end, plot_id, volume_m3, area_m2
