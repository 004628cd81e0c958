"""Find maximal runs of equal values (gaps and islands) per block, then merge across blocks.

A window partitioned only by key would sort that key's history in one task. Instead, each time block
is split into *segments* independently. Only a block's first and last segments can belong to a
longer run, so the one task that spans a whole key gets two rows per block, whatever the block size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_adjacent_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Add the run's ``stretch_first``, ``stretch_last`` and ``stretch_rows`` to every segment.

    A segment has ``keys``, ``block``, ``value``, its ``first`` and ``last`` position, its ``rows``,
    and the flags ``opens_block`` and ``closes_block``. Segments with neither flag may be omitted.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}, lane"
    window = f"{partition_clause} ORDER BY first"
    continues_run = (
        f"opens_block AND lag(struct(value)) OVER ({window}) = struct(value)"
    )
    return (
        segments.selectExpr("*", "if(opens_block OR closes_block, NULL, block) AS lane")
        .selectExpr("*", f"if({continues_run}, NULL, first) AS begins")
        .selectExpr(
            "*",
            f"max(begins) OVER ({window} ROWS UNBOUNDED PRECEDING) AS stretch_first",
        )
        .selectExpr(
            *segments.columns,
            "stretch_first",
            f"max(last) OVER ({partition_clause}, stretch_first) AS stretch_last",
            f"sum(rows) OVER ({partition_clause}, stretch_first) AS stretch_rows",
        )
    )


def find_constant_runs(
    df: DataFrame, keys: list[str], position_col: str, value: Column, min_rows: int = 1
) -> DataFrame:
    """Return one row per maximal run of at least ``min_rows`` consecutive equal values.

    ``df`` needs a ``block`` column that is non-decreasing in ``position_col``, which must be unique
    within ``keys``. The result has ``keys``, ``value``, ``first``, ``last`` and ``rows``.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy(position_col)
    value_equals = F.col("value").eqNullSafe
    flagged = df.select(*keys, "block", position_col, value.alias("value")).withColumns(
        {
            "row_no": F.row_number().over(block_window),
            "like_previous": value_equals(F.lag("value").over(block_window)),
            "like_next": value_equals(F.lead("value").over(block_window)),
            "closes_block": F.lead(position_col).over(block_window).isNull(),
        }
    )
    is_start = F.expr("row_no = 1 OR NOT like_previous")
    is_end = F.expr("closes_block OR NOT like_next")
    is_interior = (F.col("row_no") > 1) & ~F.col("closes_block")
    is_too_short = is_start & is_end & is_interior & F.lit(min_rows > 1)

    def start_value(col_name: str) -> Column:
        return F.when(is_start, F.col(col_name)).otherwise(
            F.lag(col_name).over(block_window)
        )

    segments = (
        flagged.filter((is_start | is_end) & ~is_too_short)
        .withColumns(
            {"first": start_value(position_col), "first_row": start_value("row_no")}
        )
        .filter(is_end)
        .select(
            *keys,
            "block",
            "value",
            "first",
            F.col(position_col).alias("last"),
            (F.col("row_no") - F.col("first_row") + 1).alias("rows"),
            (F.col("first_row") == 1).alias("opens_block"),
            "closes_block",
        )
        .filter(
            (F.col("rows") >= min_rows) | F.col("opens_block") | F.col("closes_block")
        )
    )
    return (
        merge_adjacent_segments(segments, keys)
        .filter(
            (F.col("first") == F.col("stretch_first"))
            & (F.col("stretch_rows") >= min_rows)
        )
        .select(
            *keys,
            "value",
            "first",
            F.col("stretch_last").alias("last"),
            F.col("stretch_rows").alias("rows"),
        )
    )
