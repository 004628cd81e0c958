"""Closure flux reports. Window functions run over aggregates, such as one row per plot and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidwise.functions.clock import calendar_date, month_start
from lidwise.functions.gas import KG_PER_HA_DAY, WARMING_POTENTIAL
from lidwise.functions.numbers import finite, varies
from lidwise.operators.quantiles import group_quantiles
from lidwise.schemas import CLOSURE_KEY
from lidwise.scratch import materialize

CONTROL_TREATMENT = "flooded"


def flux_date() -> Column:
    """Return the closure's start date as ``flux_date``."""
    return calendar_date("active_start").alias("flux_date")


def compute_plot_means(fluxes: DataFrame, plots: DataFrame) -> DataFrame:
    """Compute the mean flux, ``plot_flux``, for each plot that has a treatment and fluxes."""
    means = fluxes.groupBy("plot_id").agg(F.avg("ch4_flux").alias("plot_flux"))
    return means.join(plots.filter("treatment IS NOT NULL"), "plot_id")


def daily_flux(fluxes: DataFrame) -> DataFrame:
    """Compute the mean and standard error of the chamber means for each plot and day."""
    return (
        fluxes.filter("plot_id IS NOT NULL")
        .groupBy("plot_id", flux_date(), "chamber_id")
        .agg(F.avg("ch4_flux").alias("chamber_flux"), F.count("*").alias("closures"))
        .groupBy("plot_id", "flux_date")
        .agg(
            F.count("*").alias("chamber_count"),
            F.sum("closures").alias("closures"),
            F.avg("chamber_flux").alias("mean_flux"),
            (F.stddev_samp("chamber_flux") / F.sqrt(F.count("*"))).alias(
                "standard_error"
            ),
        )
    )


def diurnal_flux(fluxes: DataFrame, plots: DataFrame) -> DataFrame:
    """Aggregate flux by site and hour. A ``ratio_to_day`` near 1 marks a representative hour."""
    keys = ["site_id", "hour_of_day"]
    hourly = materialize(
        fluxes.join(plots, "plot_id").selectExpr(
            "site_id", "hour(active_start) AS hour_of_day", "ch4_flux"
        )
    )
    daily_mean = F.avg("mean_flux").over(Window.partitionBy("site_id"))
    return (
        hourly.groupBy(*keys)
        .agg(F.count("*").alias("closures"), F.avg("ch4_flux").alias("mean_flux"))
        .join(group_quantiles(hourly, keys, "ch4_flux", {"median_flux": 0.5}), keys)
        .withColumn("ratio_to_day", F.try_divide("mean_flux", daily_mean))
    )


def seasonal_emissions(fluxes: DataFrame, plots: DataFrame) -> DataFrame:
    """Compute each plot's seasonal CH4 in kg/ha by trapezoidal integration over measured days."""
    by_date = Window.partitionBy("plot_id").orderBy("flux_date")
    gap_days = F.datediff("flux_date", F.lag("flux_date").over(by_date))
    season_totals = (
        fluxes.groupBy("plot_id", flux_date())
        .agg(F.avg("ch4_flux").alias("day_flux"))
        .join(plots, "plot_id")
        .filter("(flux_date < planted_on OR flux_date > harvested_on) IS NOT TRUE")
        .withColumn(
            "area", gap_days * (F.col("day_flux") + F.lag("day_flux").over(by_date)) / 2
        )
        .groupBy("plot_id")
        .agg(
            F.count("*").alias("measured_days"),
            F.min("flux_date").alias("first_date"),
            F.max("flux_date").alias("last_date"),
            (F.sum("area") * KG_PER_HA_DAY["ch4"]).alias("ch4_kg_ha"),
        )
    )
    return (
        plots.select("plot_id")
        .join(season_totals, "plot_id", "left")
        .fillna({"measured_days": 0})
    )


def treatment_effects(fluxes: DataFrame, plots: DataFrame) -> DataFrame:
    """Compare each water treatment with its site's control (Welch's t, plots as replicates)."""
    variance = F.when(varies("plot_flux"), F.var_samp("plot_flux")).when(
        F.count("*") > 1, 0.0
    )
    is_control = F.col("treatment") == CONTROL_TREATMENT
    control_stats = F.max(
        F.when(is_control, F.struct("plot_count", "mean_flux", "mean_variance"))
    )
    return (
        compute_plot_means(fluxes, plots)
        .groupBy("site_id", "treatment")
        .agg(
            F.count("*").alias("plot_count"),
            F.avg("plot_flux").alias("mean_flux"),
            (variance / F.count("*")).alias("mean_variance"),
        )
        .withColumn("control", control_stats.over(Window.partitionBy("site_id")))
        .filter(~is_control)
        .selectExpr(
            "site_id",
            "treatment",
            "plot_count",
            "mean_flux",
            "coalesce(control.plot_count, 0) AS control_plots",
            "control.mean_flux AS control_flux",
            "try_divide(mean_flux, control.mean_flux) AS flux_ratio",
            "try_divide(mean_flux - control.mean_flux, sqrt(mean_variance + control.mean_variance))"
            " AS t_value",
        )
    )


def warming_potential(fluxes: DataFrame, plots: DataFrame) -> DataFrame:
    """Compute each plot's seasonal CH4 and N2O as CO2e, per hectare and per tonne of grain."""
    seasons = plots.filter("harvested_on > planted_on")
    means = (
        fluxes.join(seasons, "plot_id")
        .filter(
            calendar_date("active_start").between(
                F.col("planted_on"), F.col("harvested_on")
            )
        )
        .groupBy("plot_id")
        .agg(*(F.avg(f"{gas}_flux").alias(gas) for gas in WARMING_POTENTIAL))
    )
    season_days = F.datediff("harvested_on", "planted_on").cast("bigint")
    emissions = {
        gas: F.col(gas) * season_days * KG_PER_HA_DAY[gas] for gas in WARMING_POTENTIAL
    }
    co2e = sum(factor * emissions[gas] for gas, factor in WARMING_POTENTIAL.items())
    return seasons.join(means, "plot_id", "left").select(
        "plot_id",
        season_days.alias("season_days"),
        *(amount.alias(f"{gas}_kg_ha") for gas, amount in emissions.items()),
        co2e.alias("co2e_kg_ha"),
        per_tonne_of_grain(co2e).alias("co2e_kg_t"),
    )


def per_tonne_of_grain(per_hectare: Column) -> Column:
    return per_hectare / F.when(F.col("yield_t_ha") > 0, finite("yield_t_ha"))


def flux_rollup(fluxes: DataFrame, plots: DataFrame) -> DataFrame:
    """Roll up flux by site, treatment and month; ``depth`` is a row's number of grouping levels."""
    levels = ["site_id", "treatment", "month_start"]
    return (
        fluxes.groupBy(
            "plot_id", "chamber_id", month_start("active_start").alias("month_start")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("ch4_flux").alias("sum"),
            F.max("ch4_flux").alias("max"),
        )
        .join(plots, "plot_id")
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n").alias("closures"),
            F.count_distinct("chamber_id").alias("chamber_count"),
            (F.sum("sum") / F.sum("n")).alias("mean_flux"),
            F.max("max").alias("max_flux"),
        )
        .filter("closures > 0")
        .select("depth", *levels, "closures", "chamber_count", "mean_flux", "max_flux")
    )


def hot_moments(fluxes: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find closures above their plot's upper Tukey fence, with their share of its positive flux."""
    fluxes = materialize(
        fluxes.filter("plot_id IS NOT NULL").select(*CLOSURE_KEY, "plot_id", "ch4_flux")
    )
    quartiles = group_quantiles(
        fluxes, ["plot_id"], "ch4_flux", {"q1": 0.25, "q3": 0.75}
    )
    positive_fluxes = fluxes.filter("ch4_flux > 0")
    thresholds = (
        positive_fluxes.groupBy("plot_id")
        .agg(F.sum("ch4_flux").alias("emitted"))
        .join(quartiles, "plot_id")
        .withColumn(
            "threshold", F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
        )
    )
    return (
        positive_fluxes.join(thresholds, "plot_id")
        .filter("ch4_flux > threshold")
        .selectExpr(*fluxes.columns, "threshold", "ch4_flux / emitted AS plot_share")
    )
