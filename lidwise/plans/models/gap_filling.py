"""Estimate each plot's daily CH4 flux from soil, weather and crop age.

Flux responds multiplicatively to these conditions, so the model is linear in
``asinh(flux / scale)``, a log-like transform that also handles zero and negative flux (uptake).
A ridge regression is fitted across all plots. Each plot then gets a random intercept, which is
shrunk more strongly towards zero for plots with fewer measured days.
"""

import json
import logging
import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.folders import Folder
from lidwise.functions.clock import calendar_date
from lidwise.functions.numbers import finite
from lidwise.operators.quantiles import group_quantiles
from lidwise.plans.flux.reports import CONTROL_TREATMENT, flux_date
from lidwise.plans.models.training import (
    to_feature_vector,
    fit_deterministically,
    is_holdout,
)
from lidwise.scratch import materialize

log = logging.getLogger(__name__)

PLOT_DAY_KEY = ["plot_id", "flux_date"]

_FLUX_SCALE = 10.0
_FEATURES = {
    "soil_tc": "soil_tc",
    "water_cm": "water_cm",
    "drained_cm": "if(water_cm > 0, 0, -water_cm)",
    "air_tc": "air_tc",
    "crop_days": "datediff(flux_date, planted_on)",
    "crop_days_squared": "pow(datediff(flux_date, planted_on), 2)",
    "is_control": f"int(treatment = '{CONTROL_TREATMENT}')",
}


def fill_flux_gaps(
    fluxes: DataFrame, plots: DataFrame, soil_probes: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return measured and modelled flux for every day from each plot's first flux to its last.

    Every fourth day of the month is held out of training.
    """
    measured = materialize(
        fluxes.groupBy("plot_id", flux_date()).agg(
            F.avg("ch4_flux").alias("measured_flux")
        )
    )
    date_ranges = measured.groupBy("plot_id").agg(
        F.min("flux_date").alias("first_day"), F.max("flux_date").alias("last_day")
    )
    plot_days = (
        build_daily_features(plots.join(date_ranges, "plot_id"), soil_probes, weather)
        .join(measured, PLOT_DAY_KEY, "left")
        .withColumn("held_out", is_holdout("flux_date"))
    )
    return add_modelled_flux(
        plot_days, F.expr("if(held_out, NULL, measured_flux)")
    ).select(*PLOT_DAY_KEY, "measured_flux", "held_out", "modelled_flux")


def report_holdout_errors(filled: DataFrame, output_dir: str) -> None:
    """Log the ``compute_holdout_errors`` metrics and save them in a new ``output_dir`` subfolder."""
    errors = compute_holdout_errors(filled)
    run_dir = Folder(filled.sparkSession, output_dir).new_child("gap-fill")
    run_dir.publish_text("held_out_errors.json", json.dumps(errors))
    log.info("Mean absolute error of daily flux on held-out days: %s", errors)


def compute_holdout_errors(filled: DataFrame) -> dict[str, float | None]:
    """Compute the holdout mean absolute error of the model and of a training-median baseline."""
    measured = filled.filter("measured_flux IS NOT NULL")
    medians = group_quantiles(measured, ["held_out"], "measured_flux", {"median": 0.5})
    training_median = dict(medians.collect()).get(False)
    errors = measured.filter("held_out").agg(
        F.count("*").alias("days"),
        F.avg(F.abs(F.col("measured_flux") - F.col("modelled_flux"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("measured_flux") - F.lit(training_median))).alias(
            "median_error"
        ),
    )
    return errors.first().asDict()


def build_daily_features(
    plot_ranges: DataFrame, soil_probes: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build one feature row per plot and day, from the plot's ``first_day`` to its ``last_day``."""

    def compute_daily_means(
        df: DataFrame, key_col: str, time_col: str, *value_cols: str
    ) -> DataFrame:
        return (
            df.select(key_col, time_col, *value_cols)
            .distinct()
            .groupBy(key_col, calendar_date(time_col).alias("flux_date"))
            .agg(*(F.avg(finite(name)).alias(name) for name in value_cols))
        )

    daily_soil = compute_daily_means(
        soil_probes, "plot_id", "measured_at", "soil_tc", "water_cm"
    )
    daily_weather = compute_daily_means(weather, "site_id", "observed_at", "air_tc")
    return (
        plot_ranges.filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(0, datediff(last_day, first_day))) AS day")
        .withColumn("flux_date", F.date_add("first_day", "day"))
        .join(daily_soil, PLOT_DAY_KEY, "left")
        .join(daily_weather, ["site_id", "flux_date"], "left")
        .selectExpr(
            *PLOT_DAY_KEY,
            *(f"double({expr}) AS {name}" for name, expr in _FEATURES.items()),
        )
    )


def add_modelled_flux(plot_days: DataFrame, known_flux: Column) -> DataFrame:
    """Add ``modelled_flux`` to ``build_daily_features`` rows, training on non-null ``known_flux``.

    ``modelled_flux`` is a day's typical flux. Fluxes are skewed, so sums must use the higher
    ``expected_flux``, which averages over the training residuals (Duan's smearing estimate).
    ``level_error`` is the relative standard error shared by all of a plot's days, and ``day_error``
    is that of a single day. Without training data, fluxes are 0 and errors are null.
    """
    plot_days = materialize(
        plot_days.withColumn("target", F.asinh(finite(known_flux) / _FLUX_SCALE))
    )
    # Impute missing features with the training mean, and clip all features to the training range.
    training_stats = plot_days.filter("target IS NOT NULL").agg(
        *(F.array(F.min(name), F.avg(name), F.max(name)) for name in _FEATURES)
    )
    feature_cols = [
        F.least(
            F.greatest(F.coalesce(name, F.lit(mean or 0.0)), F.lit(low)), F.lit(high)
        )
        for name, (low, mean, high) in zip(_FEATURES, training_stats.first())
    ]
    df = plot_days.withColumn("features", to_feature_vector(F.array(*feature_cols)))
    ridge = LinearRegression(labelCol="target", regParam=0.02, solver="normal")
    models = fit_deterministically(df.filter("target IS NOT NULL"), PLOT_DAY_KEY, ridge)
    if not models:
        zero_fluxes = dict.fromkeys(["modelled_flux", "expected_flux"], F.lit(0.0))
        null_errors = dict.fromkeys(
            ["level_error", "day_error"], F.expr("double(NULL)")
        )
        return plot_days.withColumns(zero_fluxes | null_errors)

    df = models[0].transform(df).withColumn("miss", F.expr("target - prediction"))
    residual_stats = materialize(
        df.groupBy("plot_id").agg(
            F.count("miss").alias("n"),
            F.avg("miss").alias("bias"),
            F.var_pop("miss").alias("spread"),
        )
    )
    within_var, between_var = _estimate_variance_components(residual_stats)
    intercept_var = 1 / (1 / between_var + F.col("n") / within_var)
    intercept = F.coalesce(
        F.col("bias") * F.col("n") / within_var * intercept_var, F.lit(0.0)
    )
    df = df.join(residual_stats, "plot_id").withColumn(
        "typical", F.col("prediction") + intercept
    )
    residual = F.col("target") - F.col("typical")
    mean_cosh, mean_sinh = df.agg(
        F.avg(F.cosh(residual)), F.avg(F.sinh(residual))
    ).first()
    smearing_estimate = F.sinh("typical") * mean_cosh + F.cosh("typical") * mean_sinh
    # Training residuals omit the variance absorbed by the fitted intercept, and predicting a new
    # day adds that variance again. Each of the two scales the mean by exp(intercept_var / 2).
    expected = smearing_estimate * F.exp(intercept_var)
    return df.select(
        *plot_days.columns,
        (F.sinh("typical") * _FLUX_SCALE).alias("modelled_flux"),
        (expected * _FLUX_SCALE).alias("expected_flux"),
        F.sqrt(intercept_var).alias("level_error"),
        F.lit(math.sqrt(within_var)).alias("day_error"),
    )


def _estimate_variance_components(residual_stats: DataFrame) -> tuple[float, float]:
    """Estimate the within-plot and between-plot variance of the regression residuals."""
    within_var, squared_bias, mean_inverse_days = (
        residual_stats.filter("n > 0")
        .selectExpr(
            "try_divide(sum(n * spread), sum(n - 1))", "avg(bias * bias)", "avg(1 / n)"
        )
        .first()
    )
    within_var = max(squared_bias if within_var is None else within_var, 1e-6)
    return within_var, max(
        squared_bias - within_var * mean_inverse_days, within_var / 10
    )
