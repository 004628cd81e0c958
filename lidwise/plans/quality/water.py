"""Validate each plot's reported water treatment against its soil probe data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import (
    DAY,
    HOUR,
    calendar_date,
    seconds_between,
    time_block,
)
from lidwise.functions.numbers import is_finite
from lidwise.operators.stretches import find_constant_runs

MIN_DRAINAGE_HOURS = 72


def audit_water_regimes(soil_probes: DataFrame, plots: DataFrame) -> DataFrame:
    """Infer each plot's water regime from its in-season drainages and compare it to its treatment.

    A drainage is a run of below-ground water levels that lasts at least 72 hours and is followed by
    another measurement, which excludes drying the field for harvest. Rows are deduplicated, and
    gaps or missing levels do not end a run.
    """
    day = calendar_date("measured_at")
    water_levels = (
        soil_probes.filter(is_finite("water_cm"))
        .join(plots, "plot_id")
        .filter(
            day.between(F.coalesce("planted_on", day), F.coalesce("harvested_on", day))
        )
        .select("plot_id", "measured_at", "water_cm")
        .distinct()
        .withColumn("block", time_block("measured_at", 7 * DAY))
    )
    season_stats = water_levels.groupBy("plot_id").agg(
        F.count("*").alias("probe_rows"),
        F.min("water_cm").alias("lowest_cm"),
        F.max("measured_at").alias("last_measured"),
    )
    drainages = (
        find_constant_runs(
            water_levels, ["plot_id"], "measured_at", F.col("water_cm") < 0
        )
        .withColumn("hours", seconds_between("first", "last") / HOUR)
        .filter(f"value AND hours >= {MIN_DRAINAGE_HOURS}")
        .join(season_stats, "plot_id")
        .filter("last < last_measured")
        .groupBy("plot_id")
        .agg(F.count("*").alias("drainages"), F.sum("hours").alias("drained_hours"))
    )
    regime_expr = """CASE
        WHEN probe_rows = 0 THEN NULL
        WHEN drainages = 0 THEN 'flooded'
        WHEN drainages = 1 THEN 'midseason_drain'
        ELSE 'alternate_wetting'
    END AS observed_regime"""
    metric_columns = ["probe_rows", "lowest_cm", "drainages", "drained_hours"]
    return (
        plots.join(season_stats, "plot_id", "left")
        .join(drainages, "plot_id", "left")
        .fillna(0, ["probe_rows", "drainages", "drained_hours"])
        .selectExpr("plot_id", "treatment", *metric_columns, regime_expr)
        .withColumn("agrees", F.col("observed_regime") == F.col("treatment"))
    )
