"""Partition a corpus into shards along a Hilbert curve so that metadata filters can prune shards.

Only built-in Spark SQL functions are used. Statistics are computed from one narrow materialized
table, and the full documents are shuffled once.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lidwise.llm.corpus import (
    bounded_sample,
    literal_array,
    get_shuffle_partitions,
    exclusive_prefix_sum,
    text,
    unique_column_name,
)
from lidwise.scratch import materialize

# A position is the curve index followed by hash bits, which spread a skewed cell across tasks.
_POSITION_BITS = 52
_MAX_CURVE_BITS = 36
# Ranges are hash-partitioned, so several per partition are needed to balance the load.
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 8


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for its separator."""
    return F.octet_length(text()).cast("bigint") + 1


def shard_by_curve(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each document's ``curve_index``, zero-based ``shard`` and contiguous zero-based ``slot``.

    Each column in ``dimensions`` is quantised into ``2 ** bits`` cells by exact rank, which works
    for strings, numbers and dates and is robust to skew. Each shard is a contiguous range of the
    curve. Its total ``weight`` (default ``stored_size()``) is within one document of the mean;
    with ``F.lit(1)``, row counts differ by at most one.

    Null values map to cell 0, null text is treated as empty, and null or negative weights as 0.
    Ties on the curve are broken by a hash of ID and text, so results are deterministic. Duplicate
    rows get separate slots. A document that exceeds the target shard weight can leave shards empty.
    Existing columns with the added names are overwritten, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError(f"Need at least one shard, not {num_shards}")
    if not 1 <= bits * len(dimensions) <= _MAX_CURVE_BITS:
        raise ValueError(
            f"Dimensions times bits must be between 1 and {_MAX_CURVE_BITS}"
        )
    axis_cols = [
        unique_column_name(docs, f"axis{index}") for index in range(len(dimensions))
    ]
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("load", "tie", "position", "run", "number")
    ]
    weight_col, hash_col, position_col, range_col, row_number_col = temp_cols
    sharding_exprs = dict(zip(axis_cols, map(F.col, dimensions))) | {
        weight_col: F.greatest(
            (stored_size() if weight is None else weight).cast("bigint"), F.lit(0)
        ),
        hash_col: F.xxhash64("doc_id", text()),
    }
    docs = docs.withColumns(sharding_exprs)
    keys_df = materialize(docs.select(*sharding_exprs))

    curve_index = hilbert_index(_quantise_axes(keys_df, axis_cols, bits), bits)
    hash_bits = _POSITION_BITS - bits * len(axis_cols)
    position = F.shiftleft("curve_index", hash_bits) + F.shiftrightunsigned(
        hash_col, 64 - hash_bits
    )

    def add_curve_position(df: DataFrame) -> DataFrame:
        return df.withColumn("curve_index", curve_index).withColumn(
            position_col, position
        )

    keys_df = materialize(
        add_curve_position(keys_df).select(position_col, hash_col, weight_col)
    )
    range_id = _assign_balanced_ranges(keys_df, position_col)
    keys_df = keys_df.withColumn(range_col, range_id)
    sort_cols = [position_col, hash_col, weight_col]
    shard_starts = _shard_start_rows(
        keys_df, weight_col, range_col, sort_cols, num_shards
    )
    return (
        add_curve_position(docs)
        .withColumn(range_col, range_id)
        .withColumn(
            row_number_col,
            exclusive_prefix_sum(keys_df, F.lit(1), range_col, sort_cols),
        )
        .withColumn(
            "shard", _count_at_most(shard_starts, num_shards, F.col(row_number_col)) - 1
        )
        .withColumn("slot", F.col(row_number_col) - shard_starts[F.col("shard")])
        .drop(*axis_cols, *temp_cols)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` and sorted by ``slot``. ``path`` must not exist yet."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def compute_shard_bounds(
    sharded_docs: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute each shard's row count and per-dimension ``min`` and ``max`` for shard pruning."""
    bounds = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded_docs.groupBy("shard").agg(F.count("*").alias("documents"), *bounds)


def select_ranges(
    sharded_docs: DataFrame, bounds: DataFrame, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Filter written shards to the rows within every inclusive ``(low, high)`` in ``ranges``.

    ``bounds`` is the output of ``compute_shard_bounds`` for ``sharded_docs``. Only shards whose
    bounds overlap all ranges are read. A ``None`` endpoint is unbounded, and nulls never match.
    """

    def overlaps(
        min_value: Column, max_value: Column, low: object, high: object
    ) -> Column:
        meets_lower_bound = max_value.isNotNull() if low is None else max_value >= low
        return (
            meets_lower_bound
            if high is None
            else meets_lower_bound & (min_value <= high)
        )

    for name, endpoints in ranges.items():
        bounds = bounds.filter(
            overlaps(F.col(name)["min"], F.col(name)["max"], *endpoints)
        )
        sharded_docs = sharded_docs.filter(
            overlaps(F.col(name), F.col(name), *endpoints)
        )
    return sharded_docs.filter(
        F.col("shard").isin([shard for (shard,) in bounds[["shard"]].collect()])
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a grid cell, following Skilling (2004).

    Starting at the most significant bit, each axis contributes one Gray-coded digit of the index,
    and either inverts the lower bits of the first axis or swaps them with its own.
    """
    axis_names = [f"axis{index}" for index in range(len(cells))]

    def make_state(index: Column, axes: Sequence[Column]) -> Column:
        fields = zip(["index", *axis_names], [index, *axes])
        return F.struct(*(value.cast("bigint").alias(name) for name, value in fields))

    def encode_level(state: Column, bit: Column) -> Column:
        index, digit = state["index"], state["index"] % 2
        first_low_bits = state[axis_names[0]] % bit
        low_bits_by_axis = []
        for name in axis_names:
            is_set = state[name].bitwiseAND(bit) != 0
            low_bits = state[name] % bit
            digit = digit.bitwiseXOR(is_set.cast("bigint"))
            index = index * 2 + digit
            low_bits_by_axis.append(F.when(is_set, low_bits).otherwise(first_low_bits))
            first_low_bits = F.when(is_set, bit - 1 - first_low_bits).otherwise(
                low_bits
            )
        return make_state(index, [first_low_bits, *low_bits_by_axis[1:]])

    bit_masks = literal_array([1 << level for level in reversed(range(bits))])
    return F.aggregate(bit_masks, make_state(F.lit(0), cells), encode_level)["index"]


def _quantise_axes(df: DataFrame, axis_cols: list[str], bits: int) -> list[Column]:
    """Map each axis value to a cell index based on its midrank across all rows.

    Only the minimum value of each cell is collected to the driver.
    """
    counts = df.groupingSets([[axis] for axis in axis_cols], *axis_cols).agg(
        F.grouping_id().alias("dimension"), F.count("*").alias("rows")
    )
    sort_cols = ["dimension", *axis_cols]
    partitioned_counts = counts.repartitionByRange(*sort_cols)
    counts = materialize(partitioned_counts.withColumn("run", F.spark_partition_id()))
    total_rows = max(1, df.count())
    midrank = (
        exclusive_prefix_sum(counts, F.col("rows"), "run", sort_cols) % total_rows
        + F.col("rows") / 2
    )
    cell_minimums = (
        counts.withColumn("cell", F.floor(midrank / total_rows * (1 << bits)))
        .groupBy("cell")
        .agg(*(F.min(axis).alias(axis) for axis in axis_cols))
    )
    boundary_aggs = [
        F.struct(
            F.to_json(F.sort_array(F.collect_list(axis))),
            F.sort_array(
                F.collect_list(F.when(F.col(axis).isNotNull(), F.col("cell")))
            ),
        )
        for axis in axis_cols
    ]
    cells = []
    for axis, (boundaries_json, cell_ids) in zip(
        axis_cols, cell_minimums.select(boundary_aggs).first()
    ):
        boundaries = F.from_json(
            F.lit(boundaries_json), ArrayType(df.schema[axis].dataType)
        )
        cells.append(
            literal_array([0, *cell_ids])[
                _count_at_most(boundaries, len(cell_ids), F.col(axis))
            ]
        )
    return cells


def _assign_balanced_ranges(df: DataFrame, position_col: str) -> Column:
    """Assign IDs to curve ranges with roughly equal row counts. Used only for load balancing."""
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sample = bounded_sample(
        df[[position_col]], _SAMPLES_PER_RANGE * num_ranges, F.xxhash64(position_col)
    )
    boundaries = sorted(position for (position,) in sample.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]
    return _count_at_most(
        literal_array(boundaries), len(boundaries), F.col(position_col)
    )


def _shard_start_rows(
    df: DataFrame,
    weight_col: str,
    range_col: str,
    sort_cols: list[str],
    num_shards: int,
) -> Column:
    """Return each shard's first row number, assigning documents by cumulative weight midpoint."""
    total_weight = df.select(F.sum(weight_col)).first()[0] or 1
    midpoint = (
        exclusive_prefix_sum(df, F.col(weight_col), range_col, sort_cols)
        + F.col(weight_col) / 2
    )
    shard = F.least(
        F.floor(midpoint * num_shards / total_weight), F.lit(num_shards - 1)
    )
    row_counts = dict(
        df.select(shard.alias("shard")).groupBy("shard").count().collect()
    )
    return literal_array(
        list(
            accumulate((row_counts.get(n, 0) for n in range(num_shards - 1)), initial=0)
        )
    )


def _count_at_most(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements <= ``value`` in a sorted array of length ``size`` using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = literal_array(
        [1 << power for power in reversed(range(size.bit_length()))], "int"
    )
    return F.aggregate(steps, F.lit(0), advance)
