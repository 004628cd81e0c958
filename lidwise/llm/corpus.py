"""Shared DataFrame helpers for the corpus operators. None of them runs Python on executors."""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_KEY = "row_key"
ROW_KEY_TYPE = "struct<id: bigint, content: bigint>"


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key(*extra_cols: Column) -> Column:
    """Build a 16-byte surrogate key for shuffles that tolerates null and duplicate ids.

    Rows with the same id, text and ``extra_cols`` share a key. Duplicate texts with different ids
    get different keys, so a heavily duplicated text does not become a hot key.
    """
    return F.struct(
        F.xxhash64("doc_id").alias("id"),
        F.xxhash64(text(), *extra_cols).alias("content"),
    )


def join_results(
    docs: DataFrame, results: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join ``results`` to the documents on ``row_key``, replacing columns with the same names."""
    join_key = unique_column_name(docs, ROW_KEY)
    result_cols = [name for name in results.columns if name != ROW_KEY]
    keyed = docs.withColumn(join_key, row_key() if key is None else key).drop(
        *result_cols
    )
    return keyed.join(results.withColumnRenamed(ROW_KEY, join_key), join_key, how).drop(
        join_key
    )


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column."""
    temp_col = unique_column_name(docs, "result")
    docs = docs.withColumn(temp_col, result)
    fields = docs.schema[temp_col].dataType.names
    return docs.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def literal_array(values: list, element_type: str = "bigint") -> Column:
    """Build an array literal, sent to the JVM as one JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small config DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(literal_array(rows, f"struct<{schema}>"))
    )


def bounded_sample(df: DataFrame, max_rows: int, sample_hash: Column) -> DataFrame:
    """Sample at most ``max_rows`` rows, selected by ``sample_hash``.

    Rows are downsampled first because a limit alone would collect ``max_rows`` from each partition.
    """
    modulus = max(1, df.count() // (2 * max_rows))
    return (
        df.filter(F.pmod(sample_hash, modulus) == 0)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def exclusive_prefix_sum(
    materialized: DataFrame, amount: Column, range_col: str, order: list[str]
) -> Column:
    """Sum ``amount`` over all preceding rows, ordered by ``range_col`` and then ``order``.

    ``range_col`` holds the zero-based index of each range of rows. Each range is summed in its own
    task, and one total per range is collected to the driver. The returned expression is valid for
    any DataFrame with the same rows as ``materialized``.
    """
    totals = dict(materialized.groupBy(range_col).agg(F.sum(amount)).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    window = (
        Window.partitionBy(range_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = literal_array(list(accumulate(ordered_totals, initial=0)))
    return offsets[F.col(range_col)] + F.sum(amount).over(window) - amount
