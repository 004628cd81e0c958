-- uses: ebullition_split
SELECT *, CASE WHEN total_flux > 0 THEN 1 - diffusive_flux / total_flux END AS bubble_share
FROM (
    SELECT plot_id, count(*) AS closures, count(*) FILTER (jumps > 0) AS bubbling,
        avg(total_flux) AS total_flux, avg(diffusive_flux) AS diffusive_flux
    FROM ebullition_split JOIN chambers USING (chamber_id)
    WHERE plot_id IS NOT NULL
    GROUP BY plot_id
)
