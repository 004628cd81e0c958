"""Detect the periods when each chamber's lid was closed, and join readings to them.

A *run* is a maximal sequence of a chamber's consecutive readings whose status is neither null nor
0. Neither a time gap nor a change between active statuses ends it. A *closure* is a run with a
nonzero duration.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidwise.functions.clock import seconds, time_block
from lidwise.functions.status import has_key, tick, tick_block, tick_time
from lidwise.operators.series import LongSeries, Series, ShortSeries
from lidwise.operators.stretches import merge_adjacent_segments
from lidwise.schemas import CLOSURE_KEY, PERIOD_COLUMNS
from lidwise.scratch import materialize
from lidwise.settings import BLOCK_SECONDS, MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from lidwise.tasks import limit_task_size, estimate_task_count

_BLOCK_KEY = ["chamber_id", "block"]


class Closures:
    """The closures in a table of readings, and the entry point for most analyses.

    A scan of three columns builds an index with one row per run and time block. Readings are then
    joined to it on chamber and block, so no step needs a whole chamber, or even a whole closure, in
    one task. The index is materialized and counted when readings are first joined to it.
    """

    def __init__(self, readings: DataFrame):
        self.spark = readings.sparkSession
        self.all_readings = readings.filter(has_key())
        self._block_seconds = BLOCK_SECONDS.get(self.spark)
        self._blocked = self.all_readings.withColumn("tick", tick()).withColumn(
            "block", tick_block("tick", self._block_seconds)
        )
        self._index = _build_run_index(self._blocked)
        self._is_stored = False

    def stored(self) -> Closures:
        """Materialize the index once for reuse by all later calls, and return this object."""
        if not self._is_stored:
            with limit_task_size(self.spark):
                self._index, self._is_stored = materialize(self._index), True
        return self

    def runs(self) -> DataFrame:
        """Return one row per run, with its first and last timestamp and tick."""
        return self._index.filter("is_first").select(
            *PERIOD_COLUMNS, "first_tick", "last_tick"
        )

    def periods(self) -> DataFrame:
        """Return one row per closure: ``chamber_id``, ``active_start`` and ``active_end``."""
        return self._index.filter("is_closure AND is_first").select(*PERIOD_COLUMNS)

    def readings(self) -> DataFrame:
        """Return the readings in each closure, with the closure's start and end times.

        ``micros`` is the reading's timestamp in microseconds. ``elapsed`` and ``elapsed_micros``
        are the seconds and the microseconds since the closure's start.
        """
        return self._attach("is_closure")

    def run_readings(self) -> DataFrame:
        """Like ``readings``, but for all runs; ``first_tick`` distinguishes tied start times."""
        return self._attach("true", "first_tick")

    def buffered_readings(
        self,
        buffer_seconds: float,
        labels: DataFrame | None = None,
        range_partition: bool = False,
    ) -> DataFrame:
        """Join each closure to all of its chamber's readings within ``buffer_seconds`` of it.

        ``labels`` adds a few columns from a table with one row per closure. ``range_partition``
        range-partitions the output by chamber and time. Readings and closures are then joined in
        that single shuffle, regardless of the size of the index.
        """
        start = F.col("active_start") - seconds(buffer_seconds)
        end = F.col("active_end") + seconds(buffer_seconds)
        block = F.col("block")
        block_seconds = self._block_seconds
        block_range = F.sequence(
            F.when(F.col("is_first"), time_block(start, block_seconds)).otherwise(
                block
            ),
            F.when(F.col("is_last"), time_block(end, block_seconds)).otherwise(block),
        )
        segments = self.stored()._index.filter("is_closure")
        lookup = segments.select(*PERIOD_COLUMNS, F.explode(block_range).alias("block"))
        if labels is not None:
            lookup = lookup.join(labels, CLOSURE_KEY)
        lookup = lookup.withColumns({"buffer_start": start, "buffer_end": end})
        if range_partition:
            num_partitions = estimate_task_count(self.spark, self.all_readings.count())
            joined = _join_by_window(self._blocked.drop("tick"), lookup, num_partitions)
        else:
            max_blocks_per_segment = 1 + 2 * -(-buffer_seconds // block_seconds)
            joined = self._blocked.join(
                self._join_side(lookup, max_blocks_per_segment), _BLOCK_KEY
            )
        within_buffer = joined.filter(
            "reading_time BETWEEN buffer_start AND buffer_end"
        )
        return within_buffer.drop("tick", "block", "buffer_start", "buffer_end")

    def tasks(self) -> int:
        """Return the task count for the closures: one per core, and more for larger inputs.

        Adaptive query execution (AQE) would size tasks by compressed bytes, which can put millions
        of readings into the sorts and hash tables of a single task.
        """
        _, _, num_readings = self.stored()._size
        return estimate_task_count(self.spark, num_readings)

    def by_size(self) -> tuple[DataFrame, DataFrame | None]:
        """Split ``readings`` into closures that fit in one task and oversized ones, if any.

        The first DataFrame is repartitioned by closure into ``tasks()`` partitions.
        """
        limit = MAX_GROUP_ROWS.get(self.spark)
        num_tasks = self.tasks()
        _, max_run_rows, _ = self._size
        if max_run_rows <= limit:
            return self.readings().repartition(num_tasks, *CLOSURE_KEY), None
        return (
            self._attach(f"is_closure AND most_rows <= {limit}").repartition(
                num_tasks, *CLOSURE_KEY
            ),
            self._attach(f"is_closure AND most_rows > {limit}"),
        )

    def analyse(self, analysis: Callable[[DataFrame, Series], DataFrame]) -> DataFrame:
        """Apply an order-dependent ``analysis(readings, series)`` to every closure.

        Regular closures are shuffled once, by closure, and every later window and grouping reuses
        that partitioning. Oversized ones, such as those of a jammed lid, are processed per block.
        """
        regular, oversized = self.by_size()
        result = analysis(regular, ShortSeries(CLOSURE_KEY, "micros"))
        if oversized is None:
            return result
        return result.unionByName(
            analysis(oversized, LongSeries(CLOSURE_KEY, "micros"))
        )

    @cached_property
    def _size(self) -> tuple[int, int, int]:
        """Index row count, upper bound on readings per run, and estimated readings in all runs."""
        size_exprs = [
            "count(*)",
            "coalesce(max(most_rows), 0)",
            "coalesce(sum(about_rows), 0)",
        ]
        return tuple(self._index.selectExpr(*size_exprs).first())

    def _join_side(self, lookup: DataFrame, rows_per_segment: float = 1) -> DataFrame:
        """Hint a broadcast join for a table derived from the index if its estimated size is small.

        Otherwise hint a shuffle hash join, which avoids sorting the readings. AQE splits any
        partition that is skewed by duplicates in a block.
        """
        limit = MAX_BROADCAST_ROWS.get(self.spark)
        can_broadcast = self._size[0] * rows_per_segment <= limit
        return lookup.hint("broadcast" if can_broadcast else "shuffle_hash")

    def _attach(self, index_filter: str, *extra_cols: str) -> DataFrame:
        return (
            self._blocked.filter("chamber_status != 0")
            .join(
                self._join_side(self.stored()._index.filter(index_filter)), _BLOCK_KEY
            )
            .filter("tick BETWEEN first_tick AND last_tick")
            .selectExpr(
                *self.all_readings.columns,
                "active_start",
                "active_end",
                "tick >> 2 AS micros",
                "(tick >> 2) - (first_tick >> 2) AS elapsed_micros",
                "((tick >> 2) - (first_tick >> 2)) / 1e6 AS elapsed",
                *extra_cols,
            )
        )


def _join_by_window(
    readings: DataFrame, lookup: DataFrame, num_partitions: int
) -> DataFrame:
    """Join on chamber and block via a window, keeping the range partitioning a join would lose."""
    closure_cols = [name for name in lookup.columns if name not in _BLOCK_KEY]
    closures = lookup.select(*_BLOCK_KEY, F.struct(*closure_cols).alias("closure"))
    return (
        readings.unionByName(closures, allowMissingColumns=True)
        .repartitionByRange(num_partitions, *_BLOCK_KEY)
        .withColumn(
            "closures", F.collect_list("closure").over(Window.partitionBy(*_BLOCK_KEY))
        )
        .filter("closure IS NULL")
        .select(*readings.columns, F.inline("closures"))
    )


def _build_run_index(readings: DataFrame) -> DataFrame:
    """Return one row per run and time block in which that run has readings."""
    return (
        merge_adjacent_segments(_build_status_segments(readings), ["chamber_id"])
        .filter("value")
        .selectExpr(
            *_BLOCK_KEY,
            "stretch_first AS first_tick",
            "stretch_last AS last_tick",
            "stretch_rows AS most_rows",
            "about_rows",
            "first = stretch_first AS is_first",
            "last = stretch_last AS is_last",
            "(stretch_last >> 2) > (stretch_first >> 2) AS is_closure",
        )
        .withColumn("active_start", tick_time("first_tick"))
        .withColumn("active_end", tick_time("last_tick"))
    )


def _build_status_segments(readings: DataFrame) -> DataFrame:
    """Split each chamber's blocks into active and idle segments for ``merge_adjacent_segments``.

    Only a block's distinct ticks are collected: one per logger write in those few minutes,
    regardless of history length or duplicate readings. A segment's ``rows`` is the row count of
    its whole block, so the sum is an upper bound on the size of a run. ``about_rows`` prorates
    that count by the segment's share of the ticks.
    """
    starts = "filter(sequence(0, size(ticks) - 1), i -> i = 0 OR (ticks[i] ^ ticks[i - 1]) & 1 = 1)"
    segments = """inline(transform(starts, (start, n) -> struct(
        ticks[start] & 1 = 1 AS value,
        ticks[start] AS first,
        ticks[coalesce(get(starts, n + 1), size(ticks)) - 1] AS last,
        rows * (coalesce(get(starts, n + 1), size(ticks)) - start) div size(ticks) AS about_rows,
        n = 0 AS opens_block,
        n = size(starts) - 1 AS closes_block)))"""
    return (
        readings.groupBy(*_BLOCK_KEY)
        .agg(
            F.expr("sort_array(collect_set(tick)) AS ticks"), F.expr("count(*) AS rows")
        )
        .withColumn("starts", F.expr(starts))
        .selectExpr(*_BLOCK_KEY, "rows", segments)
        .filter("value OR opens_block OR closes_block")
    )
