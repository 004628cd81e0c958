"""Validate closures for flux calculation and diagnose those that fail."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidwise.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    calendar_date,
    from_micros,
    micros_between,
    seconds,
    seconds_between,
)
from lidwise.functions.labels import normalize_label
from lidwise.functions.numbers import finite
from lidwise.functions.regression import LineFit
from lidwise.operators.closures import Closures
from lidwise.operators.intervals import interval_join
from lidwise.operators.series import LongSeries, RunningAggregate, Series
from lidwise.schemas import CLOSURE_KEY, PERIOD_COLUMNS
from lidwise.scratch import materialize

# Quality thresholds that a closure must meet to give a reliable flux.
MIN_SECONDS, MAX_SECONDS = 60, 900
MIN_POINTS = 10
MAX_TEMP_RANGE = 5
MIN_R2 = 0.9


def flag_closure_quality(closures: Closures) -> DataFrame:
    """Set each closure's ``quality`` to ``'ok'`` or to the first check that it fails."""
    line_fit = LineFit("elapsed", "ch4")
    temperature = finite("chamber_tc")
    quality_expr = f"""CASE
        WHEN length_seconds < {MIN_SECONDS} OR points < {MIN_POINTS} THEN 'short'
        WHEN length_seconds > {MAX_SECONDS} THEN 'long'
        WHEN temp_range IS NULL OR temp_range > {MAX_TEMP_RANGE} THEN 'temperature'
        WHEN r2 IS NULL OR r2 < {MIN_R2} THEN 'poor_fit'
        ELSE 'ok'
    END AS quality"""
    return (
        closures.readings()
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            seconds_between("active_start", "active_end").alias("length_seconds"),
            line_fit.points.alias("points"),
            line_fit.r2.alias("r2"),
            (F.max(temperature) - F.min(temperature)).alias("temp_range"),
        )
        .drop("active_end")
        .selectExpr("*", quality_expr)
    )


def find_logging_gaps(closures: Closures, longer_than_seconds: float = 10) -> DataFrame:
    """Find logging gaps within closures, with each closure's median sampling interval."""

    def find_gaps(readings: DataFrame, series: Series) -> DataFrame:
        times = readings.select(*CLOSURE_KEY, "micros").distinct()
        intervals = (
            series.with_neighbours(times, "micros")
            .filter("previous IS NOT NULL")
            .selectExpr(*times.columns, "previous.micros AS since")
            .withColumn("gap_seconds", F.expr("(micros - since) / 1e6"))
        )
        return (
            series.with_median(intervals, "gap_seconds", "usual_seconds")
            .filter(F.col("gap_seconds") > longer_than_seconds)
            .select(
                *CLOSURE_KEY,
                from_micros("since").alias("gap_start"),
                from_micros("micros").alias("gap_end"),
                "gap_seconds",
                "usual_seconds",
            )
        )

    return closures.analyse(find_gaps)


def compute_daily_duty_cycle(periods: DataFrame) -> DataFrame:
    """Compute closure count and closed time per chamber and day, splitting closures at midnight."""
    first_day = calendar_date("active_start")
    last_day = calendar_date("active_end")
    midnight = F.col("duty_date").cast("timestamp_ntz")
    shut_micros = micros_between(
        F.greatest("active_start", midnight),
        F.least("active_end", midnight + seconds(DAY)),
    )
    return (
        periods.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.datediff(last_day, first_day)))
        )
        .withColumn("duty_date", F.date_add(first_day, "day"))
        .groupBy("chamber_id", "duty_date")
        .agg(
            F.count_if(F.col("day") == 0).alias("closures_started"),
            (F.sum(shut_micros) / MICROS_PER_SECOND).alias("shut_seconds"),
        )
    )


def analyser_conflicts(periods: DataFrame, chambers: DataFrame) -> DataFrame:
    """Find overlapping closures of two chambers on one analyser, whose air samples were mixed.

    When two closures overlap, the later starts within the other, so an interval join on the start
    time finds every pair.
    """
    chamber_analysers = chambers.select("chamber_id", "analyser_id").dropna()
    periods = materialize(
        periods.select(*PERIOD_COLUMNS).join(chamber_analysers, "chamber_id")
    )
    later_periods = periods.toDF(
        "later_chamber", "later_start", "later_end", "analyser_id"
    )
    earlier_key = "struct(chamber_id, active_start)"
    later_key = "struct(later_chamber AS chamber_id, later_start AS active_start)"
    return (
        interval_join(
            later_periods,
            periods,
            ["analyser_id"],
            "later_start",
            "active_start",
            "active_end",
        )
        .filter("later_chamber != chamber_id AND later_start < active_end")
        .filter("later_start > active_start OR later_chamber > chamber_id")
        .withColumn(
            "overlap",
            seconds_between("later_start", F.least("active_end", "later_end")),
        )
        .selectExpr(
            "*",
            f"least({earlier_key}, {later_key}) AS a",
            f"greatest({earlier_key}, {later_key}) AS b",
        )
        .selectExpr(
            "analyser_id",
            "a.chamber_id AS chamber_a",
            "a.active_start AS start_a",
            "b.chamber_id AS chamber_b",
            "b.active_start AS start_b",
            "overlap AS overlap_seconds",
        )
    )


def find_conflicting_closures(periods: DataFrame, chambers: DataFrame) -> DataFrame:
    """Return the closures in ``analyser_conflicts``, using a sweep line to avoid pairing."""
    analyser_series = LongSeries(["analyser_id"], "active_start", ties=("chamber_id",))
    analyser_periods = periods.join(
        chambers.select("chamber_id", "analyser_id").dropna(), "chamber_id"
    )
    running_df = analyser_series.with_running(
        analyser_series.with_neighbours(analyser_periods, "active_start", "active_end"),
        busy_until=RunningAggregate(F.max, "previous.active_end"),
    )
    overlap_condition = "active_start < busy_until OR next.active_start < active_end"
    return running_df.filter(overlap_condition).select(*CLOSURE_KEY)


def disturbed_closures(
    periods: DataFrame,
    chambers: DataFrame,
    field_log: DataFrame,
    settle_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Find closures measured during field work on their plot or up to ``settle_seconds`` after it.

    A single sweep in reverse time order avoids pairing closures with log entries. The entries that
    overlap a closure are those not yet settled at its start, minus those that began after its end.
    """

    def explode_events(times: dict[int, Column]) -> Column:
        events = (
            F.struct(ts.alias("at"), F.lit(kind).alias("kind"))
            for kind, ts in times.items()
        )
        return F.inline(F.array(*events))

    # Events with equal timestamps are processed in descending order, so all bounds are inclusive.
    work_start, closure_end, closure_start, settled = range(4)
    settled_at = F.greatest("started_at", "ended_at") + seconds(settle_seconds)
    work_events = (
        field_log.select(
            "*", explode_events({work_start: F.col("started_at"), settled: settled_at})
        )
        .groupBy("plot_id", "at", "kind")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct("started_at", "entry_id")).alias("entry"),
        )
    )
    closure_events = periods.join(
        chambers.filter("plot_id IS NOT NULL"), "chamber_id"
    ).select(
        "plot_id",
        *CLOSURE_KEY,
        explode_events(
            {closure_start: F.col("active_start"), closure_end: F.col("active_end")}
        ),
    )
    kind, entry_count = F.col("kind"), F.col("n")
    running_df = LongSeries(["plot_id"], "at", ties=("kind",)).with_running(
        work_events.unionByName(closure_events, allowMissingColumns=True),
        unsettled=RunningAggregate(
            F.sum, F.when(kind == settled, entry_count).otherwise(0), backwards=True
        ),
        not_begun=RunningAggregate(
            F.sum, F.when(kind == work_start, entry_count).otherwise(0), backwards=True
        ),
        earliest=RunningAggregate(
            F.min, F.when(kind == settled, F.col("entry")), backwards=True
        ),
    )
    is_closure_start = kind == closure_start
    signed_count = F.when(is_closure_start, F.col("unsettled")).otherwise(
        -F.col("not_begun")
    )
    return (
        running_df.filter("chamber_id IS NOT NULL")
        .groupBy(*CLOSURE_KEY)
        .agg(
            F.sum(signed_count).alias("entries"),
            F.max(F.when(is_closure_start, F.col("earliest.entry_id"))).alias(
                "entry_id"
            ),
        )
        .filter("entries > 0")
        .join(field_log, "entry_id")
        .withColumns(
            {
                "first_entry_id": F.col("entry_id"),
                "activity": normalize_label("activity"),
            }
        )
        .select(
            *CLOSURE_KEY, "plot_id", "entries", "first_entry_id", "activity", "remark"
        )
    )


def join_reviews_to_closures(closures: Closures, reviews: DataFrame) -> DataFrame:
    """Join each review to the closure that contains its ``marked_time``."""
    periods = closures.stored().periods()
    return interval_join(
        reviews, periods, ["chamber_id"], "marked_time", "active_start", "active_end"
    )


def sample_unreviewed_closures(
    closures: Closures, reviews: DataFrame, per_chamber: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each chamber's closures that have no verdict yet.

    The sample is the k smallest hashes, so Spark can apply the limit per task before the shuffle.
    """
    verdicts = join_reviews_to_closures(closures, reviews.filter("verdict IS NOT NULL"))
    reviewed = verdicts.select(*CLOSURE_KEY).distinct()
    candidates = materialize(closures.periods().join(reviewed, CLOSURE_KEY, "anti"))
    sample_window = Window.partitionBy("chamber_id").orderBy(
        F.xxhash64(F.lit(seed), *CLOSURE_KEY), "active_start"
    )
    unreviewed_counts = candidates.groupBy("chamber_id").agg(
        F.count("*").alias("unreviewed")
    )
    return (
        candidates.withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= per_chamber)
        .join(unreviewed_counts, "chamber_id")
        .drop("draw")
    )
