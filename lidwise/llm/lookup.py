"""Count items, such as words or byte n-grams, and sum their lookup table values per document.

The lookup table grows with the corpus and stays distributed. Its most frequent rows, up to a size
limit, are broadcast for a map-side lookup. This keeps all hot keys, and most item occurrences, out
of the join that handles the remaining items.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.llm.corpus import ROW_KEY, ROW_KEY_TYPE, row_key, text
from lidwise.llm.texts import GOLDEN_GAMMA, chunk_slices
from lidwise.scratch import materialize
from lidwise.settings import Setting

# Size limit for the broadcast part of a model. The rest is joined, so results are unaffected.
MAX_BROADCAST_BYTES = Setting("spark.lidwise.llm.maxBroadcastBytes", 16 << 20)

_CHUNK_BYTES = 2 << 20
_COUNTS_PER_FLUSH = 1 << 20

# Splits an array of texts, returning the flattened items and the item count of each text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
Batches = Iterator[pa.RecordBatch]


def count_items(
    docs: DataFrame, is_training: Column, split: Splitter, item_type: str
) -> DataFrame:
    """Count each distinct ``item`` in all texts (``uses``) and in training texts (``trained``)."""
    return (
        docs.select(
            text().alias("text"),
            F.coalesce(is_training, F.lit(False)).alias("training"),
        )
        .mapInArrow(
            partial(_compute_partial_counts, split),
            f"item {item_type}, trained bigint, uses bigint",
        )
        .groupBy("item")
        .agg(F.sum("trained").alias("trained"), F.sum("uses").alias("uses"))
    )


def sum_over_items(
    docs: DataFrame,
    lookup_df: DataFrame,
    split: Splitter,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Sum the lookup values of each text's items, returning one row per ``row_key``.

    ``lookup_df`` is a materialized table with every ``item`` in the documents, its ``uses`` count,
    and value columns of type double. Each task holds the items of about ``chunk_bytes`` of text in
    memory at a time.
    """
    value_cols = [name for name in lookup_df.columns if name not in ("item", "uses")]
    is_frequent = _frequent_items_filter(lookup_df, len(value_cols))
    frequent = lookup_df.where(is_frequent).drop("uses").toArrow().combine_chunks()
    schema_fields = [
        f"{ROW_KEY} {ROW_KEY_TYPE}",
        f"rare array<{lookup_df.schema['item'].dataType.simpleString()}>",
        *(f"{name} double" for name in value_cols),
    ]
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(frequent)
    sum_frequent = partial(_sum_frequent, frequent_broadcast, split, chunk_bytes)
    texts = docs.select(row_key().alias(ROW_KEY), text().alias("text"))
    partial_sums = materialize(texts.mapInArrow(sum_frequent, ", ".join(schema_fields)))
    rare_values = partial_sums.select(ROW_KEY, F.explode("rare").alias("item")).join(
        lookup_df.where(~is_frequent), "item"
    )
    # Duplicate rows share a key and each contributes to its sums, so divide by the row count.
    return (
        partial_sums.select(ROW_KEY, *value_cols, F.lit(1).alias("copies"))
        .unionByName(rare_values.select(ROW_KEY, *value_cols, F.lit(0).alias("copies")))
        .groupBy(ROW_KEY)
        .agg(*((F.sum(name) / F.sum("copies")).alias(name) for name in value_cols))
    )


def _compute_partial_counts(
    split: Splitter, batches: Batches, flush_at: int = _COUNTS_PER_FLUSH
) -> Batches:
    """Yield partial counts, pre-aggregating several chunks because they share most items."""
    buffer: list[pa.RecordBatch] = []

    def flush() -> list[pa.RecordBatch]:
        by_item = pa.Table.from_batches(buffer).group_by("item", use_threads=False)
        sums = by_item.aggregate([("trained", "sum"), ("uses", "sum")])
        buffer.clear()
        return sums.rename_columns(
            {"trained_sum": "trained", "uses_sum": "uses"}
        ).to_batches()

    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], _CHUNK_BYTES)
    ):
        for is_training in (True, False):
            texts = chunk["text"].filter(pc.equal(chunk["training"], is_training))
            if len(texts):
                items, counts = _value_counts(split(texts)[0])
                train_counts = pc.multiply(counts, int(is_training))
                buffer.append(
                    pa.record_batch(
                        {"item": items, "trained": train_counts, "uses": counts}
                    )
                )
        if sum(map(len, buffer)) >= flush_at:
            yield from flush()
    if buffer:
        yield from flush()


def _value_counts(items: pa.Array) -> list[pa.Array]:
    """Return distinct items and counts. Sorting integers is several times faster than hashing."""
    if pa.types.is_integer(items.type):
        return list(map(pa.array, np.unique(items.to_numpy(), return_counts=True)))
    return pc.value_counts(items).flatten()


def _build_index_lookup(
    vocabulary: pa.ChunkedArray,
) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps each item to its index in ``vocabulary``, or -1 if absent.

    Integers first probe a direct-mapped hash table, which resolves most of them in two array reads.
    """
    if not (pa.types.is_int64(vocabulary.type) and len(vocabulary)):
        return lambda items: pc.index_in(items, vocabulary).fill_null(-1).to_numpy()
    keys = vocabulary.to_numpy()
    hash_bits = len(keys).bit_length() + 2

    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * GOLDEN_GAMMA >> (64 - hash_bits)).view(
            np.int64
        )

    slots = np.zeros(1 << hash_bits, np.int32)
    fallback_index = pd.Index(keys)
    slots[hash_to_slot(keys)] = np.arange(len(keys))

    def find_indices(items: pa.Array) -> np.ndarray:
        values = items.to_numpy()
        indices = slots.take(hash_to_slot(values))
        misses = np.flatnonzero(keys.take(indices) != values)
        indices[misses] = fallback_index.get_indexer(values[misses])
        return indices

    return find_indices


def _frequent_items_filter(lookup_df: DataFrame, num_value_cols: int) -> Column:
    """Use a histogram to build a filter for the most frequent rows within the broadcast limit."""
    frequency_bucket = F.floor(4 * F.log2("uses"))
    row_bytes = F.octet_length(F.col("item").cast("string")) + 8 * num_value_cols
    histogram = lookup_df.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect()
    remaining_bytes = MAX_BROADCAST_BYTES.get(lookup_df.sparkSession)
    for bucket, bucket_bytes in sorted(histogram, reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return frequency_bucket > bucket
    return F.lit(True)


def _sum_frequent(
    frequent: Broadcast, split: Splitter, chunk_bytes: int, batches: Batches
) -> Batches:
    table = frequent.value
    find_indices = _build_index_lookup(table["item"])
    # Missing items get index -1, which selects the zero appended here.
    value_arrays = {
        name: np.append(table[name].to_numpy(), 0.0)
        for name in table.column_names
        if name != "item"
    }
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], chunk_bytes)
    ):
        items, item_counts = split(chunk["text"])
        doc_indices = np.repeat(np.arange(len(item_counts)), item_counts)
        indices = find_indices(items)
        rare_positions = np.flatnonzero(indices < 0)
        offsets = np.searchsorted(
            rare_positions, np.append(0, np.cumsum(item_counts))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                ROW_KEY: chunk[ROW_KEY],
                "rare": pa.ListArray.from_arrays(offsets, items.take(rare_positions)),
            }
            | {
                name: np.bincount(doc_indices, values[indices], len(item_counts))
                for name, values in value_arrays.items()
            }
        )
