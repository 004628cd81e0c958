"""Exact substring deduplication using a distributed suffix sort.

1. Sample the suffixes to choose splitters. Sort keys are the leading bytes followed by a hash of
   the suffix's position, so even a passage shared by a third of the corpus spans many buckets.
2. Shuffle the suffixes in compressed blocks to *ranges* of buckets. The range count grows only with
   the square root of the corpus size, so blocks stay full and few splitters are broadcast. Each
   range's task receives its other splitters through the shuffle and partitions the suffixes into
   buckets on disk. Each bucket is sorted by multikey quicksort and searched for duplicate windows.
3. A window whose leading bytes match a splitter's may have a duplicate across that boundary. Such
   windows are deduplicated per bucket and compared across buckets by a 128-bit digest.
4. Merge the duplicate windows into spans and remove them from their documents.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from math import ceil, isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidwise.llm.corpus import (
    ROW_KEY,
    ROW_KEY_TYPE,
    join_results,
    row_key,
    get_shuffle_partitions,
    text,
)
from lidwise.llm.suffixes import SuffixLayout, common_prefix_lengths, sort_rows
from lidwise.llm.texts import as_bytes, chunk_slices, splitmix64
from lidwise.operators.numbering import number_rows
from lidwise.scratch import materialize

_SAMPLES_PER_BUCKET = 64
_SUFFIXES_PER_FLUSH = 1 << 16
# Blocks with fewer suffixes than this would compress poorly.
_SUFFIXES_PER_BLOCK = 48

# A shuffle row holds either a block of ``suffixes`` records or one of its bucket's two splitters.
_SHUFFLE_SCHEMA = "bucket int, suffixes int, block binary"
_UPPER_SPLITTER, _LOWER_SPLITTER = -1, 0

Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    bucket_suffixes: int = 1 << 16,
    min_ranges: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    never span documents. Duplicates are detected on the input, and all occurrences are removed.
    ``bucket_suffixes`` sets how many suffixes are sorted at once, and up to ``min_ranges`` buckets
    each get their own task. Neither affects the result. Added columns:

    - ``removed_spans``: the maximal removed spans, as byte offsets ``start`` and exclusive ``end``.
    - ``kept_bytes``: the remaining text. It is binary because a span can split a character.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Rows
    with the same text are duplicates regardless of id. Existing columns with these names are
    overwritten. Empty input gives empty output.
    """
    layout = SuffixLayout(length)
    texts = docs.select(row_key().alias(ROW_KEY), text().alias("text"))
    splitters = _sample_splitters(texts, layout, bucket_suffixes)
    blocks = _blocks_by_bucket(texts, layout, splitters, min_ranges)
    span_schema = f"{ROW_KEY} {ROW_KEY_TYPE}, start int, end int, digest binary"
    windows = materialize(
        blocks.mapInArrow(partial(_search_buckets, layout), span_schema)
    )
    within_bucket_matches = windows.filter(F.col("digest").isNull())
    cross_bucket_matches = (
        windows.filter(F.col("digest").isNotNull())
        .withColumn("buckets", F.count("*").over(Window.partitionBy("digest")))
        .filter("buckets > 1")
        .drop("buckets")
    )
    spans = _merge_spans(within_bucket_matches.unionByName(cross_bucket_matches))
    return (
        join_results(docs, spans)
        .withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
        .withColumn(
            "kept_bytes", F.arrow_udf(_remove_spans, "binary")(text(), "removed_spans")
        )
    )


def _sample_splitters(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int
) -> DataFrame:
    """Sample the suffixes to choose an upper-bound ``key`` for each ``bucket`` except the last."""

    def sample_keys(batches: Batches) -> Batches:
        for _, keys in _extract_suffixes(
            layout, batches, ceil(bucket_suffixes / _SAMPLES_PER_BUCKET)
        ):
            yield pa.record_batch({"key": keys.view(f"V{keys.itemsize}").tolist()})

    sample = materialize(texts.mapInArrow(sample_keys, "key binary"))
    sample_size = sample.count()
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession), sample_size // _SAMPLES_PER_BUCKET
    )
    step = max(1, ceil(sample_size / num_buckets))
    splitters = number_rows(sample, ["key"], "rank").filter(F.col("rank") % step == 0)
    return splitters.selectExpr(f"int(rank div {step}) - 1 AS bucket", "key")


def _blocks_by_bucket(
    texts: DataFrame, layout: SuffixLayout, splitters: DataFrame, min_ranges: int
) -> DataFrame:
    """Shuffle suffix blocks and their bounding splitters so each bucket's rows are contiguous."""
    num_buckets = splitters.count() + 1
    buckets_per_range = ceil(num_buckets / max(min_ranges, isqrt(num_buckets)))
    range_splitters = splitters.filter(
        f"(bucket + 1) % {buckets_per_range} = 0"
    ).collect()
    coarse = np.array(
        sorted(bytes(row.key) for row in range_splitters), f"S{layout.ahead + 8}"
    )
    coarse_broadcast = texts.sparkSession.sparkContext.broadcast(coarse)
    by_range = (
        texts.mapInArrow(
            partial(_pack_by_range, layout, coarse_broadcast, buckets_per_range),
            _SHUFFLE_SCHEMA,
        )
        .union(splitters.selectExpr("bucket", str(_UPPER_SPLITTER), "key"))
        .union(splitters.selectExpr("bucket + 1", str(_LOWER_SPLITTER), "key"))
        .repartitionById(
            len(coarse) + 1, F.expr(f"int(bucket div {buckets_per_range})")
        )
    )
    if buckets_per_range == 1:
        return by_range
    splitters_first = by_range.sortWithinPartitions(F.col("suffixes") > 0, "bucket")
    by_bucket = splitters_first.mapInArrow(
        partial(_pack_by_bucket, layout), _SHUFFLE_SCHEMA
    )
    return by_bucket.sortWithinPartitions("bucket")


def _extract_suffixes(
    layout: SuffixLayout, batches: Batches, downsample_factor: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield records and bucketing keys for the minimizer suffixes, optionally downsampled."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], 1 << 20)
    ):
        data = np.frombuffer(b"".join(as_bytes(chunk["text"])), np.uint8)
        sizes = pc.binary_length(chunk["text"]).to_numpy()
        ends = np.cumsum(sizes, dtype=np.int64)
        row_keys = np.column_stack(
            [field.to_numpy() for field in chunk[ROW_KEY].flatten()]
        )
        for positions, text_indices, nearest, farthest in layout.pick(data, ends):
            text_offsets = positions - ends[text_indices] + sizes[text_indices]
            position_hashes = splitmix64(
                row_keys[text_indices].sum(axis=1) + text_offsets
            )
            sampled = np.flatnonzero(
                splitmix64(position_hashes) % downsample_factor == 0
            )
            if not len(sampled):
                continue
            records = np.empty(len(sampled), layout.record)
            records["key"], records["position"] = (
                row_keys[text_indices[sampled]],
                text_offsets[sampled],
            )
            records["nearest"], records["farthest"] = (
                nearest[sampled],
                farthest[sampled],
            )
            records["context"] = layout.contexts(
                data, positions[sampled], records["nearest"], records["farthest"]
            )
            yield records, _extract_sort_keys(layout, records)


def _extract_sort_keys(layout: SuffixLayout, records: np.ndarray) -> np.ndarray:
    tiebreakers = splitmix64(records["key"].sum(axis=1) + records["position"])
    keys = np.hstack(
        [records["context"][:, layout.behind :], tiebreakers[:, None].view("u1")]
    )
    return keys.view(f"S{keys.shape[1]}").ravel()


def _pack_by_range(
    layout: SuffixLayout, coarse: Broadcast, width: int, batches: Batches
) -> Batches:
    """Pack a partition's suffixes into blocks, each keyed by the first bucket of its range."""
    suffixes = _extract_suffixes(layout, batches)
    assignments = (
        (records, np.searchsorted(coarse.value, keys) * width)
        for records, keys in suffixes
    )
    return _pack(assignments, len(coarse.value) + 1)


def _pack_by_bucket(layout: SuffixLayout, batches: Batches) -> Batches:
    """Repack one range's blocks by bucket. Splitter rows must come first and are passed through."""
    for is_block, rows in groupby(_iter_shuffle_rows(batches), lambda row: row[1] > 0):
        if is_block:
            chunks = (
                np.frombuffer(_unpack(layout, *row[1:]), layout.record) for row in rows
            )
            assignments = (
                (
                    chunk,
                    first_bucket
                    + np.searchsorted(bounds, _extract_sort_keys(layout, chunk)),
                )
                for chunk in chunks
            )
            yield from _pack(assignments, len(bounds) + 1)
        else:
            buckets, kinds, keys = zip(*rows)
            upper_splitters = [
                key for kind, key in zip(kinds, keys) if kind == _UPPER_SPLITTER
            ]
            first_bucket, bounds = buckets[0], np.array(
                upper_splitters, f"S{layout.ahead + 8}"
            )
            yield _to_shuffle_batch(buckets, kinds, keys)


def _pack(
    assignments: Iterator[tuple[np.ndarray, np.ndarray]], num_buckets: int
) -> Batches:
    """Pack records into per-bucket blocks. Zstd compresses text far better than the shuffle codec."""
    codec = pa.Codec("zstd", compression_level=1)
    buffer: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        rows, buckets = map(np.concatenate, zip(*buffer))
        buffer.clear()
        bucket_ids, sizes = np.unique(buckets, return_counts=True)
        indices_by_bucket = np.split(
            np.argsort(buckets, kind="stable"), np.cumsum(sizes)[:-1]
        )
        blocks = [
            codec.compress(rows[indices].tobytes(), asbytes=True)
            for indices in indices_by_bucket
        ]
        return _to_shuffle_batch(bucket_ids, sizes, blocks)

    num_buffered = 0
    for records, buckets in assignments:
        buffer.append((records.view("u1").reshape(len(records), -1), buckets))
        num_buffered += len(records)
        if num_buffered >= max(_SUFFIXES_PER_FLUSH, _SUFFIXES_PER_BLOCK * num_buckets):
            num_buffered = 0
            yield flush()
    if buffer:
        yield flush()


def _unpack(layout: SuffixLayout, num_suffixes: int, block: bytes) -> bytes:
    return pa.decompress(
        block, num_suffixes * layout.record.itemsize, "zstd", asbytes=True
    )


def _to_shuffle_batch(
    buckets: Sequence, suffix_counts: Sequence, blocks: Sequence
) -> pa.RecordBatch:
    int_columns = {"bucket": np.int32(buckets), "suffixes": np.int32(suffix_counts)}
    return pa.record_batch(int_columns | {"block": list(blocks)})


def _iter_shuffle_rows(batches: Batches) -> Iterator[tuple[int, int, bytes]]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _search_buckets(layout: SuffixLayout, batches: Batches) -> Batches:
    for _, rows in groupby(_iter_shuffle_rows(batches), itemgetter(0)):
        unpacked, splitters = bytearray(), []
        for _, num_suffixes, block in rows:
            if num_suffixes > 0:
                unpacked += _unpack(layout, num_suffixes, block)
            else:
                splitters.append(np.frombuffer(block, np.uint8))
        if unpacked:
            yield from _search_bucket(
                layout, np.frombuffer(unpacked, layout.record), splitters
            )


def _search_bucket(
    layout: SuffixLayout, records: np.ndarray, splitters: list
) -> Batches:
    """Yield one bucket's duplicate spans, plus digests of the windows on its boundaries."""
    suffixes = records["context"][:, layout.behind :]
    order, lcp = sort_rows(suffixes)
    splitter_lcp = np.zeros(len(records), np.int64)
    for splitter in splitters:
        splitter_lcp = np.maximum(
            splitter_lcp, common_prefix_lengths(suffixes, splitter[:-8])[order]
        )

    is_candidate = np.max([lcp, np.roll(lcp, -1), splitter_lcp], axis=0) >= layout.lead
    records = records[order[is_candidate]]
    splitter_lcp = splitter_lcp[is_candidate]
    bytes_before, bytes_after = np.zeros((2, len(records)), np.int32)
    for left_len, duplicate_rows, distinct_rows in layout.window_classes(
        records, lcp[is_candidate]
    ):
        right_len = layout.length - left_len
        bytes_before[duplicate_rows] = left_len
        bytes_after[duplicate_rows] = np.maximum(bytes_after[duplicate_rows], right_len)
        boundary_records = records[
            distinct_rows[splitter_lcp[distinct_rows] >= right_len]
        ]
        if len(boundary_records):
            windows = boundary_records["context"][
                :, layout.behind - left_len : layout.behind + right_len
            ]
            yield _to_span_batch(
                boundary_records,
                left_len,
                right_len,
                list(map(xxhash.xxh3_128_digest, windows)),
            )
    matched = np.flatnonzero(bytes_after)
    yield _to_span_batch(
        records[matched],
        bytes_before[matched],
        bytes_after[matched],
        [None] * len(matched),
    )


def _to_span_batch(
    records: np.ndarray,
    bytes_before: np.ndarray | int,
    bytes_after: np.ndarray | int,
    digests: list,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            ROW_KEY: pa.StructArray.from_arrays(
                list(records["key"].T), ["id", "content"]
            ),
            "start": records["position"] - bytes_before,
            "end": records["position"] + bytes_after,
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy(ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
                "removed_spans"
            )
        )
    )


def _remove_spans(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
    def get_remaining_bytes(doc_text: pa.Scalar, spans: list[dict]) -> bytes:
        text_bytes = doc_text.as_buffer().to_pybytes()
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text_bytes)]
        return b"".join(text_bytes[start:end] for start, end in zip(starts, ends))

    return pa.array(
        map(get_remaining_bytes, texts, removed_spans.to_pylist()), pa.binary()
    )
