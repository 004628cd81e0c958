-- uses: ch4_fluxes
SELECT plot_id, flux_date, count(*) AS chamber_count, sum(n)::BIGINT AS closures,
    avg(flux) AS mean_flux, stddev_samp(flux) / sqrt(count(*)) AS standard_error
FROM (
    SELECT plot_id, flux_date, chamber_id, count(*) AS n, avg(ch4_flux) AS flux
    FROM ch4_fluxes
    GROUP BY ALL
)
WHERE plot_id IS NOT NULL
GROUP BY ALL
