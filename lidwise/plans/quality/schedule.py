"""Detect missed closures. Each analyser measures its chambers sequentially, in rounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidwise.functions.clock import MINUTE, seconds, time_block
from lidwise.operators.closures import Closures
from lidwise.operators.intervals import interval_join
from lidwise.scratch import materialize

ROUND_GAP_SECONDS = 30 * MINUTE

_ROUND_COLUMNS = ["analyser_id", "round_start", "last_start"]
_CHAMBER_ROUND_KEY = ["chamber_id", "round_start"]


def find_missed_closures(
    closures: Closures, chambers: DataFrame, gap_seconds: int = ROUND_GAP_SECONDS
) -> DataFrame:
    """Find chambers with no closure in a measurement round of their analyser, with the ``cause``.

    A round continues while closures start at most ``gap_seconds`` apart. The cause is
    ``still_shut`` if one of the chamber's closures spans the round's first start, ``not_shut`` if
    the chamber logged a reading within that gap of the round's starts, and ``silent`` otherwise.
    """
    gap = seconds(gap_seconds)
    periods = closures.stored().periods()
    chamber_analysers = chambers.select("chamber_id", "analyser_id").dropna()
    chamber_rounds = materialize(
        _find_chamber_rounds(periods.join(chamber_analysers, "chamber_id"), gap_seconds)
    )
    missed = materialize(
        chamber_rounds.groupBy(*_ROUND_COLUMNS)
        .agg(F.count("*").alias("chambers_measured"))
        .join(chamber_analysers, "analyser_id")
        .join(chamber_rounds, _CHAMBER_ROUND_KEY, "anti")
    )

    join_keys = ["chamber_id"]
    still_shut = interval_join(
        missed[_CHAMBER_ROUND_KEY],
        periods,
        join_keys,
        "round_start",
        "active_start",
        "active_end",
    )
    search_intervals = missed.withColumns(
        {
            "watch_from": F.col("round_start") - gap,
            "watch_to": F.col("last_start") + gap,
        }
    )
    boundary_times = _get_block_boundary_times(closures.all_readings, 2 * gap_seconds)
    logged = interval_join(
        boundary_times,
        search_intervals,
        join_keys,
        "reading_time",
        "watch_from",
        "watch_to",
    )
    shut_flags = still_shut.selectExpr(*_CHAMBER_ROUND_KEY, "true AS shut").union(
        logged.selectExpr(*_CHAMBER_ROUND_KEY, "false")
    )
    cause_expr = "CASE shut WHEN true THEN 'still_shut' WHEN false THEN 'not_shut' ELSE 'silent' END"
    return missed.join(
        shut_flags.groupBy(*_CHAMBER_ROUND_KEY).agg(F.bool_or("shut").alias("shut")),
        _CHAMBER_ROUND_KEY,
        "left",
    ).selectExpr(
        *_CHAMBER_ROUND_KEY,
        "analyser_id",
        "last_start",
        "chambers_measured",
        f"{cause_expr} AS cause",
    )


def _find_chamber_rounds(starts: DataFrame, gap_seconds: int) -> DataFrame:
    """Return one row per measurement round and chamber with a closure in that round.

    Starts within a time block no wider than the gap always belong to the same round. After
    pre-aggregation, each analyser's window partition has one row per block at any closure count.
    """
    starts_with_block = starts.withColumn(
        "block", time_block("active_start", gap_seconds)
    )
    analyser_window = Window.partitionBy("analyser_id").orderBy("block")
    continues_round = F.col("first") <= F.lag("last").over(analyser_window) + seconds(
        gap_seconds
    )
    blocks = (
        starts_with_block.groupBy("analyser_id", "block")
        .agg(F.min("active_start").alias("first"), F.max("active_start").alias("last"))
        .withColumn("begins", F.when(continues_round, None).otherwise(F.col("first")))
        .withColumn("round_start", F.max("begins").over(analyser_window))
        .withColumn(
            "last_start", F.max("last").over(Window.partitionBy(*_ROUND_COLUMNS[:2]))
        )
    )
    return (
        starts_with_block.join(blocks, ["analyser_id", "block"])
        .select(*_ROUND_COLUMNS, "chamber_id")
        .distinct()
    )


def _get_block_boundary_times(readings: DataFrame, width_seconds: int) -> DataFrame:
    """Return the first and last reading time per chamber and time block.

    Any interval at least one block wide that contains a reading also contains one of these times.
    """
    boundary_times = F.array_distinct(
        F.array(F.min("reading_time"), F.max("reading_time"))
    )
    blocks = readings.groupBy("chamber_id", time_block("reading_time", width_seconds))
    block_times = blocks.agg(boundary_times.alias("times"))
    return materialize(
        block_times.select("chamber_id", F.explode("times").alias("reading_time"))
    )
