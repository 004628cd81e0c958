"""Window operations on keyed time series: lag/lead, running aggregates and medians.

``ShortSeries`` and ``LongSeries`` give the same results. ``ShortSeries`` uses plain windows and is
for series whose size has been checked. ``LongSeries`` limits each window partition to one time
block of a series. An analysis written against ``Series`` runs on either.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lidwise.functions import ColumnOrName
from lidwise.functions.clock import MICROS_PER_SECOND, time_block
from lidwise.functions.numbers import floor_div
from lidwise.operators.quantiles import sorted_quantiles
from lidwise.scratch import materialize
from lidwise.settings import BLOCK_SECONDS


@dataclass(frozen=True)
class RunningAggregate:
    """A sum, min or max over the current and all preceding rows (following, if ``backwards``)."""

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    backwards: bool = False

    def merge(self, left: Column, right: Column) -> Column:
        if self.aggregate is F.sum:
            return F.coalesce(left + right, left, right)
        return {F.min: F.least, F.max: F.greatest}[self.aggregate](left, right)

    def window(
        self, keys: list[str], order_cols: list[str], last_row: int = 0
    ) -> WindowSpec:
        direction = F.desc if self.backwards else F.asc
        ordered_window = Window.partitionBy(*keys).orderBy(*map(direction, order_cols))
        return ordered_window.rowsBetween(Window.unboundedPreceding, last_row)


class Series(ABC):
    """Rows partitioned by non-null ``keys`` and ordered by ``time``, with ``ties`` as tiebreakers.

    ``time`` names a column holding timestamps or epoch microseconds.
    """

    def __init__(self, keys: list[str], time: str, ties: tuple[str, ...] = ()):
        self.keys = keys
        self.time = time
        self.order = [time, *ties]

    def within(self, key: str) -> Series:
        """Return a series of the same type with an additional partition key."""
        return type(self)([*self.keys, key], self.time, tuple(self.order[1:]))

    @abstractmethod
    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous`` (lag) and ``next`` (lead) structs of ``columns``; null at the ends."""

    @abstractmethod
    def with_running(self, df: DataFrame, **values: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate."""

    @abstractmethod
    def with_overall(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add one column for each aggregate, computed over the row's entire series."""

    @abstractmethod
    def with_median(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the exact median of the series' non-null values."""


class ShortSeries(Series):
    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return df.withColumns(_lag_lead_columns(columns, window))

    def with_running(self, df: DataFrame, **values: RunningAggregate) -> DataFrame:
        return df.withColumns(
            {
                name: running.aggregate(running.value).over(
                    running.window(self.keys, self.order)
                )
                for name, running in values.items()
            }
        )

    def with_overall(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def with_median(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return self.with_overall(df, **{output_col: F.percentile(value_col, 0.5)})


class LongSeries(Series):
    def with_neighbours(
        self, df: DataFrame, *columns: str, keep: Column | None = None
    ) -> DataFrame:
        """Compute lag/lead within each block, then across blocks for its first and last rows.

        ``keep`` filters the result and may reference ``previous`` and ``next``. It is applied to
        interior rows between the two shuffles to reduce the size of the second.
        """
        block_window = Window.partitionBy(*self.keys, "block").orderBy(*self.order)
        is_interior = F.col("previous").isNotNull() & F.col("next").isNotNull()
        lag_lead_cols = _lag_lead_columns(columns, block_window)
        keep = F.lit(True) if keep is None else keep
        return (
            self._with_block(df)
            .withColumns(lag_lead_cols)
            .filter(~is_interior | keep)
            .withColumn("block", F.when(is_interior, F.col("block")))
            .withColumns(
                {name: F.coalesce(name, expr) for name, expr in lag_lead_cols.items()}
            )
            .filter(keep)
            .drop("block")
        )

    def with_running(self, df: DataFrame, **values: RunningAggregate) -> DataFrame:
        """Compute running aggregates per block, then merge in offsets from other blocks' totals."""
        blocks_df = self._with_block(materialize(df))
        block_keys = [*self.keys, "block"]
        block_aggs, offset_cols, result_cols = [], [], []
        for name, running in values.items():
            offset_window = running.window(self.keys, ["block"], last_row=-1)
            agg = running.aggregate(running.value)
            block_aggs.append(agg.alias(name))
            offset_cols.append(
                running.aggregate(name).over(offset_window).alias(f"carried_{name}")
            )
            block_running = agg.over(running.window(block_keys, self.order))
            result_cols.append(
                running.merge(F.col(f"carried_{name}"), block_running).alias(name)
            )
        offsets = (
            blocks_df.groupBy(*block_keys)
            .agg(*block_aggs)
            .select(*block_keys, *offset_cols)
        )
        return blocks_df.join(offsets, block_keys).select(*df.columns, *result_cols)

    def with_overall(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        input_df = materialize(df)
        agg_cols = (agg.alias(name) for name, agg in aggregates.items())
        return input_df.join(
            materialize(input_df.groupBy(*self.keys).agg(*agg_cols)), self.keys
        )

    def with_median(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        input_df = materialize(df)
        medians = materialize(
            sorted_quantiles(input_df, self.keys, value_col, {output_col: 0.5})
        )
        return input_df.join(medians, self.keys, "left")

    def _with_block(self, df: DataFrame) -> DataFrame:
        block_seconds = BLOCK_SECONDS.get(df.sparkSession)
        if isinstance(df.schema[self.time].dataType, LongType):
            return df.withColumn(
                "block", floor_div(self.time, block_seconds * MICROS_PER_SECOND)
            )
        return df.withColumn("block", time_block(self.time, block_seconds))


def _lag_lead_columns(
    columns: tuple[str, ...], window: WindowSpec
) -> dict[str, Column]:
    row_struct = F.struct(*columns)
    return {
        "previous": F.lag(row_struct).over(window),
        "next": F.lead(row_struct).over(window),
    }
