"""Models of flux response to light, soil temperature and water level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.numbers import is_finite, varies
from lidwise.operators.curves import CurveFamily, fit_curves
from lidwise.plans.flux.conditions import add_soil_conditions

MIN_CLOSURES = 10

# CH4 fluxes at or below this value, in nmol/m2/s, are excluded from log-flux models.
MIN_FLUX = 0.01

LIGHT_RESPONSE_CURVE = CurveFamily(
    basis=lambda light, half_light, _: -light / (light + half_light),
    lowest_shape=50,
    highest_shape=5000,
    x_scale=50,
)


def fit_light_response(fluxes: DataFrame) -> DataFrame:
    """Fit each plot's CO2 flux as ``respiration - max_uptake * light / (light + half_light)``."""
    points = fluxes.selectExpr("plot_id", "mean_light AS x", "co2_flux AS y").dropna()
    return (
        fit_curves(points, ["plot_id"], LIGHT_RESPONSE_CURVE)
        .filter(F.col("points") >= MIN_CLOSURES)
        .toDF("plot_id", "closures", "respiration", "max_uptake", "half_light", "rmse")
    )


def temperature_sensitivity(
    fluxes: DataFrame, plots: DataFrame, soil_probes: DataFrame
) -> DataFrame:
    """Regress log CH4 flux on soil temperature and water level for each treatment.

    ``q10`` is the factor by which flux increases per 10 degrees. The normal equations need only
    covariances, so the fit takes one aggregation. Treatments without a unique fit are excluded.
    """
    treatment_fluxes = fluxes.filter(F.col("ch4_flux") > MIN_FLUX).join(
        plots.filter("treatment IS NOT NULL"), "plot_id"
    )
    observations = add_soil_conditions(
        treatment_fluxes.selectExpr(
            "plot_id", "active_start", "treatment", "ln(ch4_flux) AS y"
        ),
        soil_probes,
    ).filter(is_finite("soil_tc") & is_finite("water_cm"))
    columns = {"t": "soil_tc", "w": "water_cm", "y": "y"}
    covariance_pairs = ["tt", "tw", "ww", "ty", "wy", "yy"]
    return (
        observations.groupBy("treatment")
        .agg(
            F.count("*").alias("closures"),
            *(F.avg(name).alias(f"mean_{symbol}") for symbol, name in columns.items()),
            *(
                varies(name).alias(f"{symbol}_varies")
                for symbol, name in columns.items()
            ),
            *(
                F.covar_pop(columns[a], columns[b]).alias(a + b)
                for a, b in covariance_pairs
            ),
        )
        .withColumn("determinant", F.expr("tt * ww - tw * tw"))
        .filter(F.col("closures") >= MIN_CLOSURES)
        .filter("t_varies AND w_varies AND determinant > 1e-12 * tt * ww")
        .withColumn("temp_effect", F.expr("(ty * ww - wy * tw) / determinant"))
        .withColumn("water_effect", F.expr("(wy * tt - ty * tw) / determinant"))
        .selectExpr(
            "treatment",
            "closures",
            "mean_y - temp_effect * mean_t - water_effect * mean_w AS intercept",
            "temp_effect",
            "water_effect",
            "exp(10 * temp_effect) AS q10",
            "if(y_varies, try_divide(temp_effect * ty + water_effect * wy, yy), NULL) AS r2",
        )
    )
