"""Estimate per-chamber effects on CH4 flux, controlling for the day of measurement.

Log flux, centred on its site's mean, is modelled as a chamber effect plus a site-day effect, with a
ridge penalty of 1. Given the day effects, a chamber's effect is a closed-form average. Substituting
it into the normal equations leaves one days-by-days linear system per site, whose size depends on
the number of days and not on the number of chambers.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidwise.functions.clock import DAY, time_block
from lidwise.plans.models.responses import MIN_FLUX
from lidwise.scratch import materialize


def fit_chamber_day_effects(fluxes: DataFrame, plots: DataFrame) -> DataFrame:
    """Estimate ``chamber_factor``, each chamber's flux relative to its site's on the same days."""
    daily = materialize(
        fluxes.where(F.col("ch4_flux") > MIN_FLUX)
        .join(plots, "plot_id")
        .groupBy("site_id", "chamber_id", time_block("active_start", DAY).alias("day"))
        .agg(F.count("*").alias("n"), F.sum(F.log("ch4_flux")).alias("log_sum"))
    )
    site_means = daily.groupBy("site_id").agg(
        (F.sum("log_sum") / F.sum("n")).alias("site_mean")
    )
    chamber_window = Window.partitionBy("chamber_id")
    daily = materialize(
        daily.join(materialize(site_means), "site_id")
        .withColumn("y", F.expr("log_sum - n * site_mean"))
        .withColumn("weight", F.sum("n").over(chamber_window) + 1)
        .withColumn("chamber_mean", F.sum("y").over(chamber_window) / F.col("weight"))
    )
    equations = (
        daily.join(
            daily.selectExpr("chamber_id", "day AS other_day", "n AS other_n"),
            "chamber_id",
        )
        .groupBy("site_id", "day", "other_day")
        .agg(
            F.expr(
                "sum(if(day = other_day, n, 0) - n * other_n / weight) AS coefficient"
            ),
            F.expr("sum(if(day = other_day, y - n * chamber_mean, 0)) AS constant"),
        )
    )
    day_effects = equations.groupBy("site_id").applyInPandas(
        _solve_day_effects, "site_id bigint, day bigint, day_effect double"
    )
    return (
        daily.join(materialize(day_effects), ["site_id", "day"])
        .groupBy("chamber_id", "site_id")
        .agg(
            F.sum("n").alias("closures"),
            F.expr("exp(sum(y - n * day_effect) / (sum(n) + 1)) AS chamber_factor"),
        )
    )


def _solve_day_effects(equations: pd.DataFrame) -> pd.DataFrame:
    days, row_indices = np.unique(equations["day"], return_inverse=True)
    matrix = np.eye(len(days))
    matrix[row_indices, np.searchsorted(days, equations["other_day"])] += equations[
        "coefficient"
    ]
    effects = np.linalg.solve(matrix, np.bincount(row_indices, equations["constant"]))
    site_id = equations["site_id"].iloc[0]
    return pd.DataFrame({"site_id": site_id, "day": days, "day_effect": effects})
