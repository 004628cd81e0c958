"""Assign consecutive row numbers without shuffling the table into a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.scratch import materialize

# monotonically_increasing_id() stores the partition ID above this many bits of row index.
_ROW_BITS = 33


def number_rows(df: DataFrame, order_by: list[str], id_col: str) -> DataFrame:
    """Number all rows from 1 in the given order. Rows tied on ``order_by`` share a partition.

    The rows are range-sorted and materialized once, which fixes the sampled partition bounds. A
    row's number is then its index in its partition plus the sizes of the preceding partitions. Only
    those sizes, one number per partition, are collected to the driver.
    """
    ordered = materialize(
        df.orderBy(*order_by).withColumn(id_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_col, _ROW_BITS).cast("int")
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    index = F.col(id_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return ordered.withColumn(id_col, offset_array[partition_id] + index)


def number_rows_within_groups(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Add a zero-based ``position`` and a ``group_rows`` count per group of non-null ``keys``.

    Supports any group size and any number of ties, which are broken by a materialized row ID.
    """
    with_ids = materialize(df.withColumn("row_id", F.monotonically_increasing_id()))
    numbered = number_rows(with_ids, [*keys, *order_by, "row_id"], "overall")
    group_stats = numbered.groupBy(*keys).agg(
        F.min("overall").alias("group_first"), F.count("*").alias("group_rows")
    )
    position = F.col("overall") - F.col("group_first")
    return numbered.join(materialize(group_stats), keys).select(
        *df.columns, position.alias("position"), "group_rows"
    )
