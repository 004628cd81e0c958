WITH levels AS (
    SELECT *, max(measured_at) OVER (PARTITION BY plot_id) AS last_measured,
        count(*) FILTER (water_cm >= 0) OVER (PARTITION BY plot_id ORDER BY measured_at) AS spell
    FROM (
        SELECT DISTINCT plot_id, measured_at, water_cm
        FROM soil_probes JOIN plots USING (plot_id)
        WHERE isfinite(water_cm)
            AND (measured_at::DATE >= planted_on) IS NOT FALSE
            AND (measured_at::DATE <= harvested_on) IS NOT FALSE
    )
), drained AS (
    SELECT plot_id, (epoch_us(max(measured_at)) - epoch_us(min(measured_at))) / 3600e6 AS hours
    FROM levels
    WHERE water_cm < 0
    GROUP BY plot_id, spell
    HAVING hours >= 72 AND max(measured_at) < max(last_measured)
)
SELECT *,
    CASE WHEN probe_rows > 0
        THEN ['flooded', 'midseason_drain', 'alternate_wetting'][least(drainages, 2) + 1]
    END AS observed_regime,
    observed_regime = treatment AS agrees
FROM (
    SELECT plot_id, treatment,
        (SELECT count(*) FROM levels WHERE plot_id = plots.plot_id) AS probe_rows,
        (SELECT min(water_cm) FROM levels WHERE plot_id = plots.plot_id) AS lowest_cm,
        (SELECT count(*) FROM drained WHERE plot_id = plots.plot_id) AS drainages,
        coalesce((SELECT sum(hours) FROM drained WHERE plot_id = plots.plot_id), 0) AS drained_hours
    FROM plots
)
