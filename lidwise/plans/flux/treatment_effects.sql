-- uses: treatment_means
WITH arms AS (
    SELECT site_id, treatment, count(*) AS n, avg(flux) AS mean, var_samp(flux) AS spread
    FROM treatment_means
    GROUP BY ALL
)
SELECT t.site_id, t.treatment, t.n AS plot_count, t.mean AS mean_flux,
    coalesce(c.n, 0) AS control_plots, c.mean AS control_flux, t.mean / nullif(c.mean, 0) AS flux_ratio,
    (t.mean - c.mean) / nullif(sqrt(t.spread / t.n + c.spread / c.n), 0) AS t_value
FROM arms AS t LEFT JOIN arms AS c ON c.site_id = t.site_id AND c.treatment = 'flooded'
WHERE t.treatment <> 'flooded'
