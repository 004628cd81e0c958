"""Find benchmark items in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document
even when the document contains the entire item. Items are therefore partitioned by size, and for
each partition the documents are split into windows of about that size. If a document contains ``s``
of the ``q`` shingles in an item's sketch, each hash function makes the item collide with one of the
document's ``w``-shingle windows with probability at least ``s / (q + w - 1)``, regardless of
document length or shingle positions. Each partition uses enough hash functions for its worst-case
item.

A phrase shared by many items would make all of them candidates wherever it occurs. Sketches
therefore exclude common shingles, provided that every leak must still contain enough of the rest.
Candidates are filtered by shingle hash and then verified against the actual words.
"""

import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.llm.corpus import (
    ROW_KEY,
    join_results,
    row_key,
    exclusive_prefix_sum,
    text,
)
from lidwise.llm.texts import (
    GOLDEN_GAMMA,
    as_strings,
    expand_ranges,
    map_texts,
    splitmix64,
)
from lidwise.scratch import materialize

_WORD_PATTERN = re.compile(r"\w+")
# Shingles in more items than this are common. Sketches up to this size use single-shingle windows.
_SMALL_COUNT_THRESHOLD = 8
# Minimum overlap between a leak and the item's sketch, as a fraction of the item's shingles.
_SKETCH_MARGIN = 0.1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``leaks``: the ``benchmark`` items (``item_id``, ``text``) found in each document.

    Each leak has an ``item_id`` and an exact ``containment`` of at least ``threshold``. Containment
    is the fraction of the item's distinct shingles found in the document. An item shorter than
    ``shingle_words`` is treated as one shingle. Case, punctuation and whitespace are ignored. The
    false negative probability per leak is at most ``miss_rate``. The benchmark is broadcast one
    block of about ``block_bytes`` at a time, and each block requires a pass over the corpus. With a
    single block, documents are not shuffled.

    Documents and items that are null or have no words never match. Long documents and items are
    searched in full, and rows are processed independently regardless of id. Duplicate items count
    once. An existing ``leaks`` column is replaced. An empty corpus gives an empty result, and an
    empty benchmark gives no leaks.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "Need 0 < threshold <= 1, 0 < miss_rate < 1 and shingle_words > 0"
        )
    id_type = benchmark.select("item_id").dtypes[0][1]

    def prepare_search(block: DataFrame) -> tuple[Broadcast, Column]:
        index = ItemIndex(block.toArrow(), threshold, shingle_words, miss_rate)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _PickleByValue(index)
        )
        leak_type = f"struct<item_id: {id_type}, containment: double>"
        return broadcast_index, map_texts(
            partial(_find_leaks, broadcast_index), f"array<{leak_type}>"
        )

    def materialize_leaks(block: DataFrame) -> DataFrame:
        broadcast_index, leaks = prepare_search(block)
        try:
            return materialize(
                docs.select(row_key(), F.explode(leaks)).toDF(ROW_KEY, "leak")
            )
        finally:
            broadcast_index.destroy()

    blocks = _split_into_blocks(benchmark, block_bytes)
    if len(blocks) == 1:
        return docs.withColumn("leaks", F.sort_array(prepare_search(blocks[0])[1]))
    by_row = reduce(DataFrame.unionByName, map(materialize_leaks, blocks)).groupBy(
        ROW_KEY
    )
    leaks = by_row.agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    return join_results(docs, leaks).withColumn("leaks", F.coalesce("leaks", F.array()))


class ItemIndex:
    """Search index for one block of items, with their sketches and shingle hashes, rarest first."""

    def __init__(
        self, items: pa.Table, threshold: float, shingle_words: int, miss_rate: float
    ):
        self.ids = items["item_id"].to_pylist()
        self.texts = as_strings(items["text"])
        self.threshold = threshold
        shingled = _Shingled(self.texts)
        self.lengths = np.clip(shingled.n_words, 1, shingle_words)
        hash_sets = [
            np.unique(shingled.of(item, length))
            for item, length in enumerate(self.lengths)
        ]
        self.sizes = np.array(list(map(len, hash_sets)), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.needed = np.ceil(threshold * self.sizes * (1 - 1e-12)).astype(np.int64)

        hashes = np.concatenate([np.empty(0, np.uint64), *hash_sets])
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        _, item_indices = expand_ranges(self.starts, self.sizes)
        self.hashes = hashes[np.lexsort((counts[inverse], item_indices))]
        n_rare = np.bincount(
            item_indices[counts[inverse] <= _SMALL_COUNT_THRESHOLD],
            minlength=len(hash_sets),
        )
        max_missing = self.sizes - self.needed
        margin = np.ceil(_SKETCH_MARGIN * self.sizes)
        self.sketched = np.minimum(
            np.maximum(n_rare, max_missing + margin), self.sizes
        ).astype(np.int64)

        items_by_partition = defaultdict(list)
        for item in np.flatnonzero(self.sizes):
            size = int(self.sketched[item])
            window = (
                1 << (size - 1).bit_length() if size > _SMALL_COUNT_THRESHOLD else 1
            )
            items_by_partition[self.lengths[item], window].append(item)
        self.partitions = [
            _Partition(self, np.int32(members), *key, miss_rate)
            for key, members in items_by_partition.items()
        ]

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        docs = _Shingled(as_strings(texts))
        matches = [set() for _ in docs.words]
        for row, length, items in self.suspects(docs):
            doc_hashes = np.unique(docs.of(row, length))
            items = self._still_possible(
                items, self.sizes[items] - self.needed[items] + 1, doc_hashes
            )
            items = self._still_possible(items, self.sizes[items], doc_hashes)
            doc_shingles = (
                _build_shingles(docs.words[row], length) if len(items) else set()
            )
            for item in items:
                item_shingles = _build_shingles(_tokenize(self.texts[item]), length)
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self.threshold:
                    matches[row].add((self.ids[item], containment))
        return list(map(list, matches))

    def suspects(self, docs: "_Shingled") -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (document row, shingle length, candidate items) for each partition's collisions."""
        for partition in self.partitions:
            for row, spans in partition.collisions(docs).items():
                items = np.concatenate(
                    [partition.items[low:high] for low, high in spans]
                )
                yield row, partition.length, np.unique(items)

    def _still_possible(
        self, items: np.ndarray, prefix_sizes: np.ndarray, doc_hashes: np.ndarray
    ):
        """Prefix-filter items: drop any missing too many of its ``prefix_sizes`` rarest shingles."""
        positions, item_indices = expand_ranges(self.starts[items], prefix_sizes)
        hashes = self.hashes[positions]
        is_missing = (
            doc_hashes.take(np.searchsorted(doc_hashes, hashes), mode="clip") != hashes
        )
        n_missing = np.bincount(item_indices[is_missing], minlength=len(items))
        return items[self.sizes[items] - n_missing >= self.needed[items]]


class _Partition:
    """Items with the same shingle length and similar sketch sizes, sorted by MinHash value."""

    def __init__(
        self,
        index: ItemIndex,
        items: np.ndarray,
        length: int,
        window: int,
        miss_rate: float,
    ):
        self.length = length
        self.window = window
        self.shortest = index.needed[items].min()
        sizes = index.sketched[items]
        min_overlap = sizes - index.sizes[items] + index.needed[items]
        collision_prob = np.min(min_overlap / (sizes + window - 1))
        self.functions = (
            1 if collision_prob == 1 else ceil(log(miss_rate) / log(1 - collision_prob))
        )
        sketches = index.hashes[expand_ranges(index.starts[items], sizes)[0]]
        keys = np.concatenate(
            [
                np.int64(function_id) << 32 | minhashes
                for function_id, minhashes in self._minima(
                    sketches, np.cumsum(sizes) - sizes
                )
            ]
        )
        order = np.argsort(keys)
        self.keys, self.items = keys[order], np.tile(items, self.functions)[order]
        # Prefilter MinHash values with a bitmap of their low bits, which rejects nearly all probes.
        self.mask = (1 << min(24, 6 + len(keys).bit_length())) - 1 | 0xFFFF
        self.bitmap = np.zeros(self.mask + 1, bool)
        self.bitmap[keys & self.mask] = True

    def collisions(self, docs: "_Shingled") -> dict[int, set[tuple[int, int]]]:
        """Return colliding ``items`` ranges for each document long enough to contain an item."""
        sizes = docs.n_words - self.length + 1
        sizes[sizes < self.shortest] = 0
        hashes = docs.hashes(self.length)[expand_ranges(docs.starts, sizes)[0]]
        window_numbers, doc_rows = expand_ranges(
            np.zeros_like(sizes), -(-sizes // self.window)
        )
        window_starts = (np.cumsum(sizes) - sizes)[
            doc_rows
        ] + window_numbers * self.window
        spans_by_row = defaultdict(set)
        for function_id, minhashes in self._minima(hashes, window_starts):
            windows = np.flatnonzero(self.bitmap.take(minhashes & self.mask))
            probes = np.int64(function_id) << 32 | minhashes[windows]
            lows, highs = (
                np.searchsorted(self.keys, probes, side) for side in ("left", "right")
            )
            for hit in np.flatnonzero(highs > lows):
                spans_by_row[doc_rows[windows[hit]]].add((lows[hit], highs[hit]))
        return spans_by_row

    def _minima(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each hash function, yield the MinHash of every segment delimited by ``starts``."""
        hashes32 = hashes.astype(np.uint32)
        all_singletons = len(starts) == len(hashes)
        factors = splitmix64(np.arange(self.functions)).astype(np.uint32) | 1
        for function_id, values in enumerate(hashes32 * factor for factor in factors):
            yield function_id, (
                values if all_singletons else np.minimum.reduceat(values, starts)
            )


class _Shingled:
    """Tokenized texts, with shingle hashes computed on demand and cached by shingle length."""

    def __init__(self, texts: list[str]):
        self.words = list(map(_tokenize, texts))
        self.n_words = np.array(list(map(len, self.words)), np.int64)
        self.starts = np.cumsum(self.n_words) - self.n_words
        encoded_words = map(str.encode, chain.from_iterable(self.words))
        self._single = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded_words), np.uint64
        )
        self._by_length: dict[int, np.ndarray] = {}

    def hashes(self, length: int) -> np.ndarray:
        """Return the hash of the shingle starting at each word of the concatenated texts."""
        if length not in self._by_length:
            rolling = self._single
            for offset in range(1, length):
                rolling = rolling[:-1] * GOLDEN_GAMMA + self._single[offset:]
            self._by_length[length] = splitmix64(rolling)
        return self._by_length[length]

    def of(self, row: int, length: int) -> np.ndarray:
        return self.hashes(length)[self.starts[row] :][
            : max(0, self.n_words[row] - length + 1)
        ]


class _PickleByValue:
    """Wrapper that unpickles as ``value``. A plain broadcast needs this package on executors."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _split_into_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks that exceed ``block_bytes`` by at most their last item."""
    items = materialize(
        benchmark.select(
            "item_id", text().alias("text"), F.spark_partition_id().alias("run")
        )
    )
    byte_offset = exclusive_prefix_sum(
        items, F.octet_length("text") + 8, "run", ["item_id", "text"]
    )
    items = items.withColumn("block", F.floor(byte_offset / block_bytes))
    block_ids = sorted(
        row.block for row in items.select("block").distinct().collect()
    ) or [0]
    return [items.filter(F.col("block") == block_id) for block_id in block_ids]


def _find_leaks(index: Broadcast, texts: pa.Array) -> list[list[tuple]]:
    return index.value.leaks(texts)


def _tokenize(whole: str) -> list[str]:
    return _WORD_PATTERN.findall(whole.casefold())


def _build_shingles(words: list[str], length: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))
