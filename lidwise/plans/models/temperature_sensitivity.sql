-- uses: flux_with_conditions
-- Two regressors by partialling out: fit both others on soil temperature, then their residuals.
WITH observed AS (
    SELECT treatment, ln(ch4_flux) AS y, soil_tc AS t, water_cm AS w
    FROM flux_with_conditions JOIN chambers USING (chamber_id) JOIN plots USING (plot_id)
    WHERE ch4_flux > 0.01 AND isfinite(soil_tc) AND isfinite(water_cm) AND treatment IS NOT NULL
), partialled AS (
    SELECT *, w - regr_slope(w, t) OVER (PARTITION BY treatment) * t AS w_rest FROM observed
), water AS (
    SELECT *, regr_slope(y, w_rest) OVER (PARTITION BY treatment) AS b FROM partialled
    WHERE isfinite(w_rest)
)
SELECT treatment, count(*) AS closures, regr_intercept(y - b * w, t) AS intercept,
    regr_slope(y - b * w, t) AS temp_effect, max(b) AS water_effect, exp(10 * temp_effect) AS q10,
    1 - var_pop(y - b * w) * (1 - regr_r2(y - b * w, t)) / nullif(var_pop(y), 0) AS r2
FROM water
WHERE isfinite(b)
GROUP BY treatment
HAVING count(*) >= 10 AND var_pop(w_rest) > 1e-12 * var_pop(w)
