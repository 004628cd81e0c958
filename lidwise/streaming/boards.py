"""Streaming tables that remain correct when readings arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lidwise.functions.clock import DAY, MINUTE, floor_time, seconds
from lidwise.functions.numbers import finite
from lidwise.functions.status import has_key, is_active, tick, tick_time
from lidwise.plans.extraction.incremental import update_summary
from lidwise.plans.extraction.sessions import MEAN_SOURCE_COLUMNS
from lidwise.schemas import TABLE_TYPES
from lidwise.scratch import materialize
from lidwise.sinks.store import (
    BY_CHAMBER_BUCKET,
    Partitioning,
    Store,
    Table,
    StagedUpdate,
)
from lidwise.streaming.runner import start_stream

MAX_DELAY_SECONDS = DAY

LATE_READINGS = Table("late_readings", TABLE_TYPES["readings"])

_MINUTE_KEY = {"chamber_id": "bigint", "minute_start": "timestamp_ntz"}
_MINUTE_SUM_TYPES = (
    {"row_count": "bigint", "active_rows": "bigint"}
    | {f"{source}_sum": "double" for source in MEAN_SOURCE_COLUMNS.values()}
    | {f"{source}_count": "bigint" for source in MEAN_SOURCE_COLUMNS.values()}
)
_DATE_BUCKETS = Partitioning(
    "minute_date", "CAST(minute_start AS DATE)"
).and_chamber_bucket()
_MINUTE_MEANS = Table(
    "minute_means",
    _MINUTE_KEY | dict.fromkeys(MEAN_SOURCE_COLUMNS, "double") | _MINUTE_SUM_TYPES,
    _DATE_BUCKETS,
    list(_MINUTE_KEY),
)

_CHAMBER_STATE = Table(
    "chamber_state",
    {
        "chamber_id": "bigint",
        "row_count": "bigint",
        "last_time": "timestamp_ntz",
        "last_status": "double",
        "shut_since": "timestamp_ntz",
        "last_idle_tick": "bigint",
    },
    BY_CHAMBER_BUCKET,
)
_ACTIVE_TICKS = Table(
    "shut_ticks", {"chamber_id": "bigint", "tick": "bigint"}, BY_CHAMBER_BUCKET
)


def start_session_summary(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``incremental.SUMMARY``, retracting sessions that late readings invalidate."""
    return start_stream("session_summary", update_summary, readings, store, every)


def start_minute_means(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain per-minute means. Readings loaded over a day late go to ``LATE_READINGS`` instead."""
    return start_stream("minute_means", _update_minute_means, readings, store, every)


def minute_means(store: Store) -> DataFrame:
    """Read the row counts and means of finite values per chamber and clock minute."""
    return store.read(_MINUTE_MEANS).select(
        *_MINUTE_KEY, "row_count", "active_rows", *MEAN_SOURCE_COLUMNS
    )


def _update_minute_means(store: Store, update: StagedUpdate, batch: DataFrame) -> None:
    readings_df = batch.filter(has_key())
    deadline = F.col("reading_time") + seconds(MAX_DELAY_SECONDS)
    is_late = (F.col("loaded_at") > deadline).eqNullSafe(True)
    increments_df = readings_df.filter(~is_late).select(
        "chamber_id",
        floor_time("reading_time", MINUTE).alias("minute_start"),
        F.lit(1).alias("row_count"),
        is_active().cast("int").alias("active_rows"),
        *(finite(name).alias(f"{name}_sum") for name in MEAN_SOURCE_COLUMNS.values()),
        *(
            finite(name).isNotNull().cast("int").alias(f"{name}_count")
            for name in MEAN_SOURCE_COLUMNS.values()
        ),
    )
    affected_keys = store.touched(_MINUTE_MEANS, increments_df)
    totals_df = (
        increments_df.union(
            store.read(_MINUTE_MEANS, affected_keys).select(*increments_df.columns)
        )
        .groupBy(*_MINUTE_KEY)
        .agg(*(F.sum(name).alias(name) for name in _MINUTE_SUM_TYPES))
    )
    mean_exprs = {
        name: F.try_divide(f"{source}_sum", f"{source}_count")
        for name, source in MEAN_SOURCE_COLUMNS.items()
    }
    update.replace(_MINUTE_MEANS, totals_df.withColumns(mean_exprs), affected_keys)
    update.append(LATE_READINGS, readings_df.filter(is_late))


def start_chamber_state(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain per-chamber state, used to detect loggers that stop reporting and jammed lids."""
    return start_stream("chamber_state", _update_chamber_state, readings, store, every)


def chamber_state(store: Store) -> DataFrame:
    """Read each chamber's row count, latest reading by event time, and current closure start."""
    return store.read(_CHAMBER_STATE).drop("last_idle_tick")


def _update_chamber_state(store: Store, update: StagedUpdate, batch: DataFrame) -> None:
    """Upsert the state of each chamber in the batch.

    A late idle reading can split the current active run anywhere, so that run's ticks are stored.
    """
    readings_df = batch.filter(has_key()).withColumn("tick", tick())
    chamber_ids_df = readings_df.select("chamber_id").distinct()
    state_keys, tick_keys = (
        store.touched(table, readings_df) for table in (_CHAMBER_STATE, _ACTIVE_TICKS)
    )
    stored_state_df = store.read(_CHAMBER_STATE, state_keys)
    stored_ticks_df = store.read(_ACTIVE_TICKS, tick_keys)
    incoming_df = readings_df.select(
        "chamber_id",
        F.lit(1).alias("row_count"),
        F.col("reading_time").alias("last_time"),
        F.col("chamber_status").alias("last_status"),
        F.when(~is_active(), F.col("tick")).alias("last_idle_tick"),
    )
    merged_state_df = materialize(
        incoming_df.union(
            stored_state_df.join(chamber_ids_df, "chamber_id", "semi").select(
                *incoming_df.columns
            )
        )
        .groupBy("chamber_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max(F.struct("last_time", "last_status")).alias("last"),
            F.max("last_idle_tick").alias("last_idle_tick"),
        )
        .select("chamber_id", "row_count", "last.*", "last_idle_tick")
    )
    active_ticks_df = materialize(
        readings_df.filter(is_active())
        .select(*_ACTIVE_TICKS.types)
        .union(stored_ticks_df)
        .join(merged_state_df.filter(is_active("last_status")), "chamber_id")
        .filter("last_idle_tick IS NULL OR tick > last_idle_tick")
        .select(*_ACTIVE_TICKS.types)
        .distinct()
    )
    closure_starts_df = active_ticks_df.groupBy("chamber_id").agg(
        F.min(tick_time("tick")).alias("shut_since")
    )
    updated_state_df = merged_state_df.join(closure_starts_df, "chamber_id", "left")
    update.replace(
        _ACTIVE_TICKS,
        active_ticks_df.union(
            stored_ticks_df.join(merged_state_df, "chamber_id", "anti")
        ),
        tick_keys,
    )
    update.replace(
        _CHAMBER_STATE,
        updated_state_df.unionByName(
            stored_state_df.join(merged_state_df, "chamber_id", "anti")
        ),
        state_keys,
    )
