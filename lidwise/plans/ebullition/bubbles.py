"""Detect bubbles as sudden CH4 increases in a closed chamber, and separate them from diffusion.

A closure's *points* are its mean CH4 per whole second. A *step* is the change between consecutive
points. A *jump* is a step whose rate exceeds the closure's median rate by more than
``JUMP_PPB_PER_SECOND``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import HOUR, floor_time, from_micros, seconds, time_block
from lidwise.functions.gas import air_sum_aggs, flux, merged_air_mean_aggs
from lidwise.functions.numbers import finite, is_finite, snap_to_zero
from lidwise.functions.regression import LineFit
from lidwise.operators.closures import Closures
from lidwise.operators.series import RunningAggregate, Series
from lidwise.schemas import CLOSURE_KEY

JUMP_PPB_PER_SECOND = 10


def resample_to_seconds(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the mean CH4 per closure and second, with times truncated to the second."""
    truncated_micros = F.expr("micros - pmod(micros, 1000000) AS micros")
    mean_ch4 = F.avg(finite("ch4")).alias("ch4")
    return readings.groupBy(*CLOSURE_KEY, truncated_micros).agg(mean_ch4, *aggregates)


def with_steps(points: DataFrame, series: Series) -> DataFrame:
    """Add ``rise``, ``seconds``, ``rate`` and ``is_jump`` for the step from the previous point."""
    steps = (
        series.with_neighbours(points, "micros", "ch4")
        .selectExpr(
            *points.columns,
            "ch4 - previous.ch4 AS rise",
            "(micros - previous.micros) div 1000000 AS seconds",
        )
        .withColumn("rate", F.expr("rise / seconds"))
    )
    is_jump = F.expr(f"(rate > median_rate + {JUMP_PPB_PER_SECOND}) IS TRUE")
    return series.with_median(steps, "rate", "median_rate").withColumn(
        "is_jump", is_jump
    )


def compute_ch4_steps(readings: DataFrame, series: Series) -> DataFrame:
    return with_steps(resample_to_seconds(readings.filter(is_finite("ch4"))), series)


def bubble_events(closures: Closures) -> DataFrame:
    """Return one row per run of consecutive jumps, with its CH4 rise in excess of diffusion."""

    def aggregate_events(readings: DataFrame, series: Series) -> DataFrame:
        non_jump_count = RunningAggregate(F.sum, F.expr("int(NOT is_jump)"))
        return (
            series.with_running(
                compute_ch4_steps(readings, series), calm_steps=non_jump_count
            )
            .filter("is_jump")
            .groupBy(*CLOSURE_KEY, "calm_steps")
            .agg(
                from_micros(F.expr("min(micros - seconds * 1000000)")).alias(
                    "bubble_start"
                ),
                from_micros(F.max("micros")).alias("bubble_end"),
                F.count("*").alias("jumps"),
                F.expr("sum(rise) - max(median_rate) * sum(seconds) AS excess_ppb"),
            )
            .drop("calm_steps")
        )

    return closures.analyse(aggregate_events)


def bubble_free_slopes(closures: Closures) -> DataFrame:
    """Return the slope of each closure's longest jump-free segment, using the earliest on ties."""

    def fit_longest_segment(readings: DataFrame, series: Series) -> DataFrame:
        jump_count = RunningAggregate(F.sum, F.expr("int(is_jump)"))
        segments = (
            series.with_running(compute_ch4_steps(readings, series), piece=jump_count)
            .withColumn(
                "second", F.expr("micros div 1000000") - time_block("active_start", 1)
            )
            .groupBy(*CLOSURE_KEY, "piece")
            .agg(
                from_micros(F.min("micros")).alias("piece_start"),
                from_micros(F.max("micros")).alias("piece_end"),
                F.count("*").alias("points"),
                LineFit("second", "ch4").slope.alias("slope"),
            )
        )
        longest = "max_by(struct(piece_start, piece_end, points, slope), struct(points, -piece))"
        return (
            segments.groupBy(*CLOSURE_KEY)
            .agg(F.count("*").alias("pieces"), F.expr(longest).alias("longest"))
            .filter("pieces > 1 OR longest.points > 1")
            .select(*CLOSURE_KEY, "pieces", "longest.*")
        )

    return closures.analyse(fit_longest_segment).withColumns(snap_to_zero("slope"))


def compute_step_rates(closures: Closures) -> DataFrame:
    """Compute each closure's jump count, rates with and without jumps, and mean air conditions.

    Closures with no steps are excluded.
    """

    def aggregate_rates(readings: DataFrame, series: Series) -> DataFrame:
        # Seconds without CH4 still provide temperature and pressure, so keep them in a separate
        # window partition.
        points = resample_to_seconds(readings, *air_sum_aggs()).selectExpr(
            "*", "isnull(ch4) AS no_ch4"
        )
        return (
            with_steps(points, series.within("no_ch4"))
            .groupBy(*CLOSURE_KEY)
            .agg(
                *merged_air_mean_aggs(),
                F.count_if("is_jump").alias("jumps"),
                overall_rate("NOT no_ch4").alias("total_rate"),
                overall_rate("NOT no_ch4 AND NOT is_jump").alias("diffusive_rate"),
            )
            .filter("total_rate IS NOT NULL")
        )

    return closures.analyse(aggregate_rates)


def overall_rate(predicate: str) -> Column:
    """Build an aggregate of total rise over total seconds for steps matching a SQL predicate."""
    return F.expr(
        f"sum(rise) FILTER (WHERE {predicate}) / sum(seconds) FILTER (WHERE {predicate})"
    )


def split_fluxes(closures: Closures, chambers: DataFrame) -> DataFrame:
    """Return each closure's total, diffusive and bubble CH4 flux, with its plot ID."""
    return (
        compute_step_rates(closures)
        .join(chambers, "chamber_id")
        .select(
            *CLOSURE_KEY,
            "plot_id",
            "jumps",
            flux("total_rate").alias("total_flux"),
            flux("diffusive_rate").alias("diffusive_flux"),
        )
        .dropna(subset=["total_flux", "diffusive_flux"])
        .withColumn(
            "bubble_flux", F.expr("if(jumps = 0, 0, total_flux - diffusive_flux)")
        )
        .withColumns(snap_to_zero("total_flux", "diffusive_flux", "bubble_flux"))
    )


def share_by_plot(fluxes: DataFrame) -> DataFrame:
    """Compute the bubble share of each plot's mean CH4 flux from the output of ``split_fluxes``."""
    share_sql = "CASE WHEN total_flux > 0 THEN 1 - diffusive_flux / total_flux END"
    return (
        fluxes.filter("plot_id IS NOT NULL")
        .groupBy("plot_id")
        .agg(
            *_bubbling_count_aggs(),
            F.avg("total_flux").alias("total_flux"),
            F.avg("diffusive_flux").alias("diffusive_flux"),
        )
        .withColumn("bubble_share", F.expr(share_sql))
        .withColumns(snap_to_zero("total_flux", "diffusive_flux", "bubble_share"))
    )


def bubbling_by_pressure_trend(
    closures: Closures,
    chambers: DataFrame,
    plots: DataFrame,
    weather: DataFrame,
    hours: int = 3,
) -> DataFrame:
    """Compute the share of closures with bubbles by site and pressure trend in prior ``hours``."""
    pressure = (
        weather.filter(is_finite("pressure_hpa"))
        .groupBy("site_id", F.col("observed_at").alias("hour"))
        .agg(F.max("pressure_hpa").alias("now"))
    )
    lagged = pressure.select(
        "site_id",
        (F.col("hour") + seconds(hours * HOUR)).alias("hour"),
        F.col("now").alias("past"),
    )
    trend_sql = """CASE WHEN now < past THEN 'falling' WHEN now > past THEN 'rising'
        WHEN now = past THEN 'steady' END AS trend"""
    trends = pressure.join(lagged, ["site_id", "hour"]).selectExpr(
        "site_id", "hour", trend_sql
    )
    return (
        compute_step_rates(closures)
        .join(chambers.join(plots, "plot_id"), "chamber_id")
        .withColumn("hour", floor_time("active_start", HOUR))
        .join(trends, ["site_id", "hour"], "left")
        .fillna({"trend": "unknown"})
        .groupBy("site_id", "trend")
        .agg(*_bubbling_count_aggs())
        .withColumn("bubbling_share", F.expr("bubbling / closures"))
    )


def _bubbling_count_aggs() -> list[Column]:
    return [F.count("*").alias("closures"), F.expr("count_if(jumps > 0) AS bubbling")]
