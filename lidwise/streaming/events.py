"""Streaming queries that emit each event once, in the micro-batch that completes it.

Output is append-only, so each chamber's readings must arrive in event-time order, and readings from
the same clock second must be in the same batch. Order within a batch does not matter.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lidwise.functions.clock import duration_seconds, floor_time, seconds_between
from lidwise.functions.gas import (
    AIR_SUM_TYPES,
    air_sum_aggs,
    flux,
    merged_air_mean_aggs,
)
from lidwise.functions.numbers import is_finite, snap_to_zero
from lidwise.functions.regression import LineFit
from lidwise.functions.status import has_key, is_active, tick
from lidwise.operators.closures import Closures
from lidwise.operators.moments import MOMENT_TYPES, merge_line_fits, moment_aggs
from lidwise.operators.series import LongSeries, ShortSeries
from lidwise.schemas import PERIOD_COLUMNS, PERIOD_TYPES
from lidwise.scratch import materialize
from lidwise.sinks.store import (
    BY_CHAMBER_BUCKET,
    BY_START_MONTH,
    Store,
    Table,
    StagedUpdate,
)
from lidwise.streaming.runner import start_stream

# Alert when CH4 rises faster than this rate between consecutive points within the maximum gap.
ALERT_PPB_PER_SECOND = 25
ALERT_MAX_GAP_SECONDS = 10

FINISHED_PERIODS = Table(
    "finished_periods",
    PERIOD_TYPES | {"duration_seconds": "bigint", "closure_readings": "bigint"},
    BY_START_MONTH,
)
FINISHED_FLUXES = Table(
    "finished_fluxes",
    PERIOD_TYPES | {"points": "bigint", "ch4_flux": "double"},
    BY_START_MONTH,
)
BUBBLE_ALERTS = Table(
    "bubble_alerts",
    {
        "chamber_id": "bigint",
        "alert_time": "timestamp_ntz",
        "gap_seconds": "bigint",
        "rise_ppb": "double",
    },
)

# The state of an unfinished run holds one aggregated segment for each batch that it spans.
_RUN_SEGMENT_TYPES = PERIOD_TYPES | {"first_tick": "bigint"}
_OPEN_PERIODS = Table(
    "open_periods", _RUN_SEGMENT_TYPES | {"readings": "bigint"}, BY_CHAMBER_BUCKET
)
_OPEN_FLUXES = Table(
    "open_fluxes", _RUN_SEGMENT_TYPES | MOMENT_TYPES | AIR_SUM_TYPES, BY_CHAMBER_BUCKET
)
_RUN_KEY = ["chamber_id", "run"]
_LAST_POINTS = Table(
    "last_points",
    {"chamber_id": "bigint", "point_time": "timestamp_ntz", "ch4": "double"},
    BY_CHAMBER_BUCKET,
)


def start_active_periods(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each closure to ``FINISHED_PERIODS`` as soon as its chamber goes idle again."""
    return start_stream(
        "active_periods", _emit_finished_periods, readings, store, every
    )


def start_closure_flux(
    readings: DataFrame, chambers: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each closure's CH4 flux to ``FINISHED_FLUXES`` as soon as the lid opens."""
    return start_stream(
        "closure_flux", partial(_emit_finished_fluxes, chambers), readings, store, every
    )


def start_bubble_alerts(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append to ``BUBBLE_ALERTS`` whenever CH4 rises sharply in a closed chamber."""
    return start_stream("bubble_alerts", _emit_bubble_alerts, readings, store, every)


def _emit_finished_periods(
    store: Store, update: StagedUpdate, batch: DataFrame
) -> None:
    periods = (
        _finalize_run_segments(
            store, update, batch, _OPEN_PERIODS, [F.count("*").alias("readings")]
        )
        .groupBy(*_RUN_KEY)
        .agg(*_period_bound_aggregates(), F.sum("readings").alias("closure_readings"))
        .filter("active_end > active_start")
        .withColumn("duration_seconds", duration_seconds("active_start", "active_end"))
    )
    update.append(FINISHED_PERIODS, periods)


def _emit_finished_fluxes(
    chambers: DataFrame, store: Store, update: StagedUpdate, batch: DataFrame
) -> None:
    aggregates = [*moment_aggs(LineFit("elapsed", "ch4")), *air_sum_aggs()]
    run_series = ShortSeries(_RUN_KEY, "active_start")
    segments = run_series.with_overall(
        _finalize_run_segments(store, update, batch, _OPEN_FLUXES, aggregates),
        run_start=F.min("active_start"),
    )
    # Elapsed time is relative to each segment's start, so rebase it to the start of the run.
    offset = seconds_between("run_start", "active_start")
    aligned = segments.withColumns(
        {name: F.col(name) + offset for name in ("mean_x", "min_x", "max_x")}
    )
    fluxes = (
        merge_line_fits(
            aligned, run_series, *_period_bound_aggregates(), *merged_air_mean_aggs()
        )
        .join(chambers, "chamber_id")
        .withColumn("ch4_flux", flux("slope"))
        .filter("ch4_flux IS NOT NULL")
        .withColumns(snap_to_zero("ch4_flux"))
    )
    update.append(FINISHED_FLUXES, fluxes)


def _period_bound_aggregates() -> list[Column]:
    return [
        F.min("active_start").alias("active_start"),
        F.max("active_end").alias("active_end"),
    ]


def _finalize_run_segments(
    store: Store,
    update: StagedUpdate,
    batch: DataFrame,
    state_table: Table,
    aggregates: list[Column],
) -> DataFrame:
    """Return the segments of the runs that end in this batch, labelled by ``run``.

    Unfinished segments are saved to ``state_table``. All segments before a chamber's first idle
    reading in the batch, including those loaded from state, belong to the same run.
    """
    closures = Closures(batch)
    affected_partitions = store.touched(state_table, batch)
    idle_bounds = (
        closures.all_readings.filter(~is_active())
        .groupBy("chamber_id")
        .agg(F.min(tick()).alias("first_idle"), F.max(tick()).alias("last_idle"))
    )
    segments = materialize(
        closures.run_readings()
        .groupBy(*PERIOD_COLUMNS, "first_tick")
        .agg(*aggregates)
        .unionByName(store.read(state_table, affected_partitions))
        .join(idle_bounds, "chamber_id", "left")
        .selectExpr(
            *state_table.types,
            "greatest(first_tick, first_idle) AS run",
            "(first_tick < last_idle) IS TRUE AS is_finished",
        )
    )
    update.replace(state_table, segments.filter("NOT is_finished"), affected_partitions)
    return segments.filter("is_finished")


def _emit_bubble_alerts(store: Store, update: StagedUpdate, batch: DataFrame) -> None:
    affected_partitions = store.touched(_LAST_POINTS, batch)
    points = (
        batch.filter(has_key() & is_active() & is_finite("ch4"))
        .select("chamber_id", floor_time("reading_time", 1).alias("point_time"), "ch4")
        .union(store.read(_LAST_POINTS, affected_partitions))
        .groupBy("chamber_id", "point_time")
        .agg(F.max("ch4").alias("ch4"))
    )
    gap = seconds_between("previous.point_time", "point_time")
    rise = F.col("ch4") - F.col("previous.ch4")
    is_alert = (gap <= ALERT_MAX_GAP_SECONDS) & (rise > ALERT_PPB_PER_SECOND * gap)
    is_last = F.col("next").isNull()
    alert_or_last_points = materialize(
        LongSeries(["chamber_id"], "point_time").with_neighbours(
            points, "point_time", "ch4", keep=is_alert | is_last
        )
    )
    alert_columns = {
        "alert_time": F.col("point_time"),
        "gap_seconds": gap,
        "rise_ppb": rise,
    }
    update.append(
        BUBBLE_ALERTS, alert_or_last_points.filter(is_alert).withColumns(alert_columns)
    )
    update.replace(
        _LAST_POINTS, alert_or_last_points.filter(is_last), affected_partitions
    )
