"""Deduplicate readings and apply fixes as upserts or deletes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidwise.functions.clock import time_block
from lidwise.functions.status import has_key, is_active, tick, tick_time
from lidwise.operators.stretches import merge_adjacent_segments
from lidwise.plans.ingest.loading import READINGS
from lidwise.schemas import (
    CLOSURE_KEY,
    MEASUREMENT_COLUMNS,
    READING_KEY,
    TABLE_TYPES,
    VALUE_COLUMNS,
)
from lidwise.scratch import materialize
from lidwise.settings import BLOCK_SECONDS
from lidwise.sinks.store import BY_READING_MONTH, Store, Table

MERGED_FIXES = Table(
    "merged_fixes",
    TABLE_TYPES["reading_fixes"],
    BY_READING_MONTH.and_chamber_bucket(),
    READING_KEY,
)

_BLOCK_KEY = ["chamber_id", "block"]


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Keep the last loaded reading per chamber and time, breaking ties by the greatest values.

    ``copies`` counts the input rows for the key, and ``conflicting`` flags differing values.
    """
    values = F.struct(*VALUE_COLUMNS)
    return (
        readings.filter(has_key())
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.struct("loaded_at", *VALUE_COLUMNS)).alias("kept"),
            F.count("*").alias("copies"),
            (F.min(values) != F.max(values)).alias("conflicting"),
        )
        .select("*", "kept.*")
        .select(*MEASUREMENT_COLUMNS, "loaded_at", "copies", "conflicting")
    )


def apply_fixes(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the latest fix for each chamber and time; upserted rows carry their ``fix_id``.

    A fix removes all readings with its key and, unless it is a delete, inserts a new row.
    """
    latest_fixes = (
        fixes.groupBy(*READING_KEY)
        .agg(
            F.max(F.struct("issued_at", "fix_id", "is_delete", *VALUE_COLUMNS)).alias(
                "fix"
            )
        )
        .select(*READING_KEY, "fix.*")
    )
    upserts = latest_fixes.filter("NOT is_delete").selectExpr(
        *MEASUREMENT_COLUMNS, "issued_at AS loaded_at", "fix_id"
    )
    unchanged = readings.join(latest_fixes, READING_KEY, "anti")
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def merge_fixes(store: Store, fixes: DataFrame) -> None:
    """Merge fixes into ``READINGS``, rewriting only the affected date and bucket partitions.

    Merged fixes are recorded, so the merge is idempotent and a late-arriving older fix does not
    overwrite a newer one. Only the history for the affected months and chamber buckets is read.
    """
    merged = store.read(MERGED_FIXES, store.touched(MERGED_FIXES, fixes))
    pending = materialize(fixes.join(merged, ["fix_id", *READING_KEY], "anti"))
    partitions = store.touched(READINGS, pending)
    if not partitions:
        return
    candidates = pending.unionByName(
        merged.join(pending.select(*READING_KEY).distinct(), READING_KEY)
    )
    with store.update() as update:
        update.replace(
            READINGS,
            apply_fixes(store.read(READINGS, partitions), candidates),
            partitions,
        )
        update.append(MERGED_FIXES, pending)


def find_closure_changes(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Find the closures that fixes would add, remove, or change in end time or reading count.

    Readings are scanned once and split into segments by time block. Only blocks containing a fix
    are recomputed; the old and new closures are then built by merging adjacent segments.
    """
    block = time_block("reading_time", BLOCK_SECONDS.get(readings.sparkSession)).alias(
        "block"
    )
    affected_blocks = materialize(fixes.select("chamber_id", block).distinct())
    states = materialize(
        readings.filter(has_key())
        .join(
            materialize(affected_blocks.select("chamber_id").distinct()),
            "chamber_id",
            "semi",
        )
        .groupBy(*READING_KEY, "chamber_status")
        .agg(F.count("*").alias("copies"), block)
    )
    old_segments = materialize(_build_block_segments(states))
    corrected = apply_fixes(states.join(affected_blocks, _BLOCK_KEY, "semi"), fixes)
    corrected = corrected.withColumn("block", block).fillna({"copies": 1})
    new_segments = old_segments.join(affected_blocks, _BLOCK_KEY, "anti").unionByName(
        _build_block_segments(corrected)
    )
    change_kind = """CASE
        WHEN old_end IS NULL THEN 'added'
        WHEN new_end IS NULL THEN 'removed'
        WHEN old_end != new_end OR old_readings != new_readings THEN 'changed'
    END AS change_kind"""
    return (
        _merge_segments_into_closures("old", old_segments)
        .join(_merge_segments_into_closures("new", new_segments), CLOSURE_KEY, "full")
        .selectExpr(
            *CLOSURE_KEY,
            change_kind,
            "old_end",
            "old_readings",
            "new_end",
            "new_readings",
        )
        .filter("change_kind IS NOT NULL")
    )


def _build_block_segments(states: DataFrame) -> DataFrame:
    """Build per-block active/idle segments with exact counts for ``merge_adjacent_segments``."""
    block_window = Window.partitionBy(*_BLOCK_KEY)
    ordered_window = block_window.orderBy("tick")
    return (
        states.withColumns({"tick": tick(), "value": is_active()})
        .withColumn("changes", F.col("value") != F.lag("value").over(ordered_window))
        .withColumn("piece", F.count_if("changes").over(ordered_window))
        .groupBy(*_BLOCK_KEY, "piece", "value")
        .agg(
            F.min("tick").alias("first"),
            F.max("tick").alias("last"),
            F.expr("sum(copies) rows"),
        )
        .withColumn("opens_block", F.col("piece") == 0)
        .withColumn("closes_block", F.col("piece") == F.max("piece").over(block_window))
    )


def _merge_segments_into_closures(prefix: str, segments: DataFrame) -> DataFrame:
    start = tick_time("stretch_first")
    end = tick_time("stretch_last")
    runs = merge_adjacent_segments(segments, ["chamber_id"]).filter(
        "value AND first = stretch_first"
    )
    return runs.filter(end > start).select(
        "chamber_id",
        start.alias("active_start"),
        end.alias(f"{prefix}_end"),
        F.col("stretch_rows").alias(f"{prefix}_readings"),
    )
