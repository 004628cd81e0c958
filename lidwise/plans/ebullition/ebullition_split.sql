-- uses: ch4_steps, closure_air
SELECT chamber_id, active_start, count(*) FILTER (is_jump) AS jumps,
    k * sum(rise) / sum(span) AS total_flux,
    k * sum(rise) FILTER (NOT is_jump) / sum(span) FILTER (NOT is_jump) AS diffusive_flux,
    if(jumps = 0, 0, total_flux - diffusive_flux) AS bubble_flux
FROM ch4_steps JOIN closure_air USING (chamber_id, active_start)
WHERE rise IS NOT NULL AND isfinite(k)
GROUP BY chamber_id, active_start, k
