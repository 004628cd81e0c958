"""Helpers for tables of chat turns with columns ``conv_id``, ``turn``, ``role`` and ``text``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidwise.llm.corpus import text
from lidwise.operators.numbering import number_rows_within_groups
from lidwise.scratch import materialize
from lidwise.settings import Setting

# Conversations above this size are split across multiple tasks. This does not affect results.
MAX_CONVERSATION_BYTES = Setting("spark.lidwise.llm.maxConversationBytes", 4 << 20)

TURN_ORDER = ("turn", "role", "text")

_ROW_OVERHEAD = 100


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Cast to the turn schema and drop null ``conv_id`` rows. Null roles and texts become empty."""
    return turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text().alias("text"),
    )


def conversation_ids(df: DataFrame) -> DataFrame:
    return (
        df.select(F.col("conv_id").cast("bigint").alias("conv_id")).dropna().distinct()
    )


def split_by_size(turns: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split turns into conversations that fit in one task and oversized ones (None if absent)."""
    size = F.octet_length("text") if "text" in turns.columns else F.lit(0)
    sizes = turns.groupBy("conv_id").agg(F.sum(size + _ROW_OVERHEAD).alias("size"))
    max_bytes = MAX_CONVERSATION_BYTES.get(turns.sparkSession)
    oversized = materialize(sizes.filter(F.col("size") > max_bytes).select("conv_id"))
    if oversized.isEmpty():
        return turns, None
    return turns.join(oversized, "conv_id", "anti"), turns.join(
        oversized, "conv_id", "semi"
    )


def number_turns(turns: DataFrame, order: Sequence[str] = TURN_ORDER) -> DataFrame:
    """Add each row's zero-based ``position`` within its conversation. Nulls sort first."""
    ordinary, oversized = split_by_size(turns)
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    numbered = ordinary.withColumn("position", row_number.cast("bigint") - 1)
    if oversized is None:
        return numbered
    return numbered.union(
        number_rows_within_groups(oversized, ["conv_id"], [*order])[numbered.columns]
    )
