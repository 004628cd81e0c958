"""Incrementally update the stored session summary with new and late-arriving readings.

A late reading can create, extend, split or move sessions, but cannot affect those that ended well
before it. For each chamber in a batch, the summary is therefore recomputed from an ``anchor``: the
start of the last stored session that began more than one buffer interval before the chamber's
earliest new reading. If the chamber has since logged a whole day without a session, the start of
that day is used instead. Chambers not in the batch are unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import calendar_date, seconds
from lidwise.functions.status import has_key
from lidwise.operators.closures import Closures
from lidwise.plans.extraction.periods import BUFFER_SECONDS
from lidwise.plans.extraction.sessions import (
    MEAN_SOURCE_COLUMNS,
    STATISTIC_TYPES,
    compute_session_statistics,
)
from lidwise.schemas import CLOSURE_KEY, MEASUREMENT_TYPES, PERIOD_TYPES, READING_KEY
from lidwise.scratch import materialize
from lidwise.sinks.store import (
    BY_CHAMBER_BUCKET,
    BY_START_MONTH,
    PartitionKeys,
    Store,
    Table,
    StagedUpdate,
    define_readings_table,
)

_MONTH_BUCKETS = BY_START_MONTH.and_chamber_bucket()
SUMMARY = Table(
    "session_summary", PERIOD_TYPES | STATISTIC_TYPES, _MONTH_BUCKETS, CLOSURE_KEY
)

# State tables: all ingested readings, and the dates on which each chamber has readings.
_READING_HISTORY = define_readings_table(
    "summary_readings",
    {
        name: MEASUREMENT_TYPES[name]
        for name in (*READING_KEY, "chamber_status", *MEAN_SOURCE_COLUMNS.values())
    },
)
_CHAMBER_DAYS = Table(
    "summary_days", {"chamber_id": "bigint", "day": "date"}, BY_CHAMBER_BUCKET
)


def refresh_summary(store: Store, readings: DataFrame, batch_number: int) -> None:
    """Apply a batch of readings, skipping it if already applied. Batch numbers must increase."""
    store.apply_batch("summary", batch_number, update_summary, readings)


def update_summary(store: Store, update: StagedUpdate, readings: DataFrame) -> None:
    """Append a batch to the history and overwrite the affected partitions of ``SUMMARY``."""
    batch = readings.filter(has_key()).select(*_READING_HISTORY.types)
    batch_days = materialize(
        batch.groupBy("chamber_id", calendar_date("reading_time").alias("day")).agg(
            F.min("reading_time").alias("earliest")
        )
    )
    batch_chambers = batch_days.groupBy("chamber_id").agg(
        F.min("earliest").alias("earliest")
    )
    stored_days = store.read(
        _CHAMBER_DAYS, store.touched(_CHAMBER_DAYS, batch_chambers)
    ).join(batch_chambers, "chamber_id", "semi")
    stored_sessions = store.read(
        SUMMARY, _get_partition_keys(store, SUMMARY, stored_days)
    )
    bounds = materialize(
        _find_recompute_bounds(batch_chambers, stored_sessions, stored_days)
    )
    affected_days = (
        stored_days.union(batch_days.select(*_CHAMBER_DAYS.types))
        .join(bounds, "chamber_id")
        .filter("anchor IS NULL OR day >= CAST(needed_from AS DATE)")
    )
    history = (
        store.read(
            _READING_HISTORY,
            _get_partition_keys(store, _READING_HISTORY, affected_days),
        )
        .join(bounds, "chamber_id")
        .filter("anchor IS NULL OR reading_time >= needed_from")
    )
    recomputed = (
        compute_session_statistics(
            Closures(batch.union(history.select(*batch.columns)))
        )
        .join(bounds, "chamber_id")
        .filter("anchor IS NULL OR active_start >= anchor")
    )
    partition_keys = _get_partition_keys(store, SUMMARY, affected_days)
    unchanged = (
        store.read(SUMMARY, partition_keys)
        .join(bounds.withColumn("is_touched", F.lit(True)), "chamber_id", "left")
        .filter("is_touched IS NULL OR active_start < anchor")
    )
    update.replace(
        SUMMARY, recomputed.unionByName(unchanged.drop("is_touched")), partition_keys
    )
    update.append(_READING_HISTORY, batch)
    update.append(
        _CHAMBER_DAYS, batch_days.join(stored_days, list(_CHAMBER_DAYS.types), "anti")
    )


def _find_recompute_bounds(
    batch_chambers: DataFrame, sessions: DataFrame, days: DataFrame
) -> DataFrame:
    """Return ``anchor`` and ``needed_from`` per affected chamber; null means a full recompute."""
    buffer = seconds(BUFFER_SECONDS)
    cutoff = F.col("earliest") - buffer
    last_session = (
        sessions.join(batch_chambers, "chamber_id")
        .filter(F.col("active_start") < cutoff)
        .groupBy("chamber_id")
        .agg(
            F.max("active_start").alias("active_start"),
            F.max("active_end").alias("active_end"),
        )
    )
    last_day = (
        days.join(batch_chambers, "chamber_id")
        .filter(F.col("day") < cutoff.cast("date"))
        .groupBy("chamber_id")
        .agg(F.max("day").cast("timestamp_ntz").alias("midnight"))
    )
    anchor = F.expr(
        "IF(midnight IS NULL OR active_end >= midnight, active_start, midnight)"
    )
    return (
        batch_chambers.join(last_session, "chamber_id", "left")
        .join(last_day, "chamber_id", "left")
        .select(
            "chamber_id", anchor.alias("anchor"), (anchor - buffer).alias("needed_from")
        )
    )


def _get_partition_keys(store: Store, table: Table, days: DataFrame) -> PartitionKeys:
    """Return the partition keys for readings taken, or sessions started, on these chamber-days."""
    time_cols = dict.fromkeys(["reading_time", "active_start"], F.col("day"))
    return store.touched(table, days.withColumns(time_cols))
