"""Time range joins, implemented as equi-joins on a key and a time block.

Joining on the key alone would compare every point of a key with every interval of that key, in
one task. With the block in the join key, a point is compared only with nearby intervals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidwise.functions.clock import DAY, seconds, time_block
from lidwise.settings import BLOCK_SECONDS

# Blocks are grouped into a hierarchy of cells, each level 64 times as wide as the one below.
_LEVEL_BITS = 6
_LEVELS = 7


def with_block(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(
        "block", time_block(time_col, BLOCK_SECONDS.get(df.sparkSession))
    )


def join_overlapping_blocks(
    intervals: DataFrame, blocks: DataFrame, keys: list[str], start: str, end: str
) -> DataFrame:
    """Join each interval to the rows of ``blocks`` whose ``block`` it overlaps.

    Each interval is exploded into cells at the finest level where it spans at most 65 of them, so
    one that lasts years costs no more than one that lasts hours, and empty blocks cost nothing.
    """
    block_seconds = BLOCK_SECONDS.get(intervals.sparkSession)
    span_bits = F.length(F.bin(F.col("last_block") - F.col("first_block")))

    def to_cell(block_col: str) -> Column:
        return F.call_function(
            "shiftright", F.col(block_col), F.col("level") * _LEVEL_BITS
        )

    interval_cells = (
        intervals.filter(F.col(start) <= F.col(end))
        .withColumn("first_block", time_block(start, block_seconds))
        .withColumn("last_block", time_block(end, block_seconds))
        .withColumn("level", ((span_bits - 1) / _LEVEL_BITS).cast("int"))
        .withColumn(
            "cell", F.explode(F.sequence(to_cell("first_block"), to_cell("last_block")))
        )
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1)))
    block_cells = blocks.withColumn("level", levels).withColumn(
        "cell", to_cell("block")
    )
    return (
        interval_cells.join(block_cells, [*keys, "level", "cell"])
        .filter(F.col("block").between(F.col("first_block"), F.col("last_block")))
        .drop("level", "cell", "first_block", "last_block")
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join points to the intervals with the same keys where ``start <= time_col <= end``.

    ``points`` is scanned twice, once only for its keys and time. Nulls never match.
    """
    points = with_block(points, time_col)
    blocks = points.select(*keys, "block").distinct()
    return (
        points.join(
            join_overlapping_blocks(intervals, blocks, keys, start, end),
            [*keys, "block"],
        )
        .filter(F.col(time_col).between(F.col(start), F.col(end)))
        .drop("block")
    )


def as_of_join(
    events: DataFrame,
    observations: DataFrame,
    keys: list[str],
    event_time: str,
    observed_time: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join each event to the latest observation at or before it and within the tolerance.

    Unmatched events get nulls. Both sides are unioned and sorted within a key and a time block,
    which avoids a pairwise join. Each block's last observation is also replicated to the later
    blocks within the tolerance.
    """
    # Narrow blocks reduce skew from hot keys; wide blocks need less replication.
    block_seconds = min(max(tolerance_seconds // 4, 1), DAY)
    tolerance = seconds(tolerance_seconds)
    value_cols = [
        name for name in observations.columns if name not in (*keys, observed_time)
    ]
    observed_at = F.col("observation")[observed_time]

    deduplicated = observations.dropna(subset=[*keys, observed_time]).distinct()
    observation_rows = deduplicated.select(
        *keys,
        time_block(observed_time, block_seconds).alias("block"),
        F.struct(observed_time, *value_cols).alias("observation"),
    )
    block_range = F.sequence(
        F.col("block"), time_block(observed_at + tolerance, block_seconds)
    )
    replicated_rows = (
        observation_rows.groupBy(*keys, "block")
        .agg(F.max("observation").alias("observation"))
        .withColumn("block", F.explode(F.array_remove(block_range, F.col("block"))))
    )
    event_rows = events.select(
        *keys,
        time_block(event_time, block_seconds).alias("block"),
        F.col(event_time).alias("at"),
        F.struct(*events.columns).alias("event"),
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("at", F.col("event").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_tolerance = observed_at + tolerance >= F.col("at")
    return (
        observation_rows.unionByName(replicated_rows)
        .withColumn("at", observed_at)
        .unionByName(event_rows, allowMissingColumns=True)
        .withColumn("observation", F.max("observation").over(running_window))
        .filter(F.col("event").isNotNull())
        .withColumn("observation", F.when(within_tolerance, F.col("observation")))
        .select("event.*", "observation.*")
    )
