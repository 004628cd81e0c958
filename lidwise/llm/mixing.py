"""Sample corpus sources to target weights and shard the result as a global shuffle would.

Each source's documents are put in seeded random order and split into blocks by word count. Each
epoch uses a new permutation of the blocks, and a source's quota is the number of consecutive draws
from these permutations that comes closest to its target. A binary tree over the shards splits the
quotas by multivariate hypergeometric sampling, which matches the distribution of a global block
shuffle. Each shard then samples the blocks in its own range of every source's draw sequence and
shuffles their documents. The mixture is exactly the union of the shards' samples.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.llm.corpus import (
    ROW_KEY,
    join_results,
    create_literal_df,
    row_key,
    get_shuffle_partitions,
    exclusive_prefix_sum,
    text,
    unique_column_name,
)
from lidwise.llm.texts import expand_ranges, splitmix64
from lidwise.scratch import materialize

# Limits the size of the source table, which is broadcast.
MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# NumPy's hypergeometric sampler needs a population under a billion. The block size is increased to
# stay well below that.
_MAX_BLOCKS = 500_000_000
# Small sources use smaller blocks, so they still have this many to approximate their target.
_MIN_BLOCKS = 256
_RANGES_PER_PARTITION = 8
_PLAN_SCHEMA = """source_index int, source_size bigint, target double, words_before bigint,
    first_run int, runs int, whole_epochs int, extra_words double, width bigint, blocks bigint"""
_DRAWS_PER_BATCH = 1 << 18

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture. ``draws`` has one row for each time a row of ``members`` is sampled."""

    docs: DataFrame
    members: DataFrame
    draws: DataFrame
    shards: int

    def documents(self) -> DataFrame:
        """Return the mixture, with one row per document for each ``epoch`` that samples it.

        Partitions are ordered by ``mix_shard``, then by the random sort key ``mix_order``.
        """
        draws = self.draws.select(ROW_KEY, "epoch", "mix_shard", "mix_order")
        mixed = join_results(self.docs, draws, "inner", row_key(_source_column()))
        partitions_per_shard = ceil(
            get_shuffle_partitions(mixed.sparkSession) / self.shards
        )
        partition_id = F.expr(
            f"mix_shard * {partitions_per_shard} + int(((mix_order >> 32) + {2**31}) * {partitions_per_shard} >> 32)"
        )
        return mixed.repartitionById(
            self.shards * partitions_per_shard, partition_id
        ).sortWithinPartitions("mix_order")

    def unordered(self) -> DataFrame:
        """Return each input row once per draw, for downstream steps that do their own ordering."""
        count_col = unique_column_name(self.docs, "times")
        draw_counts = materialize(
            self.draws.groupBy(ROW_KEY).agg(F.count("*").alias(count_col))
        )
        sampled = join_results(
            self.docs, draw_counts, "inner", row_key(_source_column())
        )
        return sampled.withColumn(
            count_col, F.explode(F.sequence(F.lit(1), count_col))
        ).drop(count_col)

    def ledger(self) -> DataFrame:
        """Report each input row's word count, sampled word count, and source size and target.

        ``shards`` lists the shard that sampled the row in each epoch.
        """
        shards = F.sort_array(F.collect_list(F.struct("epoch", "mix_shard")))[
            "mix_shard"
        ]
        shard_assignments = self.draws.groupBy(ROW_KEY).agg(shards.alias("shards"))
        return (
            self.members.join(shard_assignments, ROW_KEY, "left")
            .withColumn("shards", F.coalesce("shards", F.array()))
            .withColumn("taken", F.col("size") * F.size("shards"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(
                "doc_id", "size", "source_size", "target", "taken", "source", "shards"
            )
            .fillna(0, "target")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    volume: float = 1.0,
    max_epochs: float = 1.0,
    shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Sample ``volume`` times the weighted sources' total word count, allocated by ``weights``.

    Each source is capped at ``max_epochs`` times its word count, and the excess is redistributed to
    the others. Documents are never split and belong to the block where they start, so a source
    deviates from its target by at most half its largest block. A block whose midpoint falls exactly
    on the target is excluded. The sample depends only on the rows and ``seed``. ``shards`` defaults
    to the number of shuffle partitions.

    The ``source`` column identifies a row's source, and null is treated as a regular source.
    Sources missing from ``weights`` are excluded. Null and empty texts count as zero words and are
    sampled with their block. Rows with the same id, text and source are sampled together, as one
    longer document. Output columns overwrite input columns of the same name, and an empty corpus
    produces an empty mixture.
    """
    spark = docs.sparkSession
    shards = get_shuffle_partitions(spark) if shards is None else shards
    if len(weights) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    if (
        min(volume, max_epochs, seed, *weights.values()) < 0
        or min(shards, block_words) < 1
    ):
        raise ValueError(
            "Shards and block_words must be positive, and nothing may be negative"
        )

    members = materialize(_select_members(docs, list(weights)))
    plan = _plan_sources(members, list(weights.values()), volume, max_epochs)
    block_words = max(
        block_words, ceil(sum(source["target"] for source in plan) / _MAX_BLOCKS)
    )
    for source in plan:
        source["width"] = max(1, min(block_words, source["source_size"] // _MIN_BLOCKS))
        source["blocks"] = ceil(source["source_size"] / source["width"])
    plan_df = F.broadcast(create_literal_df(spark, plan, _PLAN_SCHEMA))
    members = members.join(plan_df, "source_index", "left")
    block_assignments = materialize(_assign_blocks(members.filter("target > 0"), seed))

    block_counts = np.array([source["blocks"] for source in plan], np.int64)
    quotas = block_counts * np.array(
        [source["whole_epochs"] for source in plan], np.int64
    )
    for index, num_draws in _count_last_epoch_draws(
        block_assignments, plan_df, seed
    ).collect():
        quotas[index] += num_draws
    sampled_blocks = spark.range(shards if quotas.any() else 0).mapInArrow(
        partial(_draw_blocks, quotas, block_counts, shards, seed),
        "source_index int, block bigint, epoch int, mix_shard int",
    )
    draws = block_assignments.join(
        sampled_blocks.hint("shuffle_hash"), ["source_index", "block"]
    )
    sort_key = F.xxhash64(F.lit(seed), ROW_KEY, "epoch")
    return Mixture(docs, members, draws.withColumn("mix_order", sort_key), shards)


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``volume * sum(sizes)`` by weight, redistributing any excess over a source's cap."""
    targets = [Fraction(0)] * len(sizes)
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    for index in sorted(
        nonzero_weights, key=lambda index: sizes[index] / nonzero_weights[index]
    ):
        uncapped_target = remaining_words * nonzero_weights[index] / remaining_weight
        targets[index] = min(uncapped_target, Fraction(max_epochs) * sizes[index])
        remaining_words -= targets[index]
        remaining_weight -= nonzero_weights[index]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all preceding shards and to this shard.

    Each tree node's split is seeded by its shard range, so shards can traverse the tree
    independently and still get consistent results.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // shards - total * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_size)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
    return offsets, quotas


def permute(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray, inverse: bool = False
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, element-wise.

    Uses a Feistel network over the next even power of two, with cycle walking until the result is
    in range. ``inverse`` runs the rounds in reverse order to invert the permutation.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in reversed(range(4)) if inverse else range(4):
            left, right = right, left ^ (
                splitmix64(right * 4 + round_index + keys[pending]) & mask
            )
        values[pending] = right << bits | left
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def permutation_keys(seed: int, sources: np.ndarray, epochs: np.ndarray) -> np.ndarray:
    return splitmix64(
        splitmix64(sources.astype(np.int64) << 32 | epochs) + np.uint64(seed)
    )


def _source_column() -> Column:
    return F.col("source").cast("string")


def _select_members(docs: DataFrame, sources: list[str | None]) -> DataFrame:
    rows = [{"name": name, "source_index": index} for index, name in enumerate(sources)]
    source_lookup = F.broadcast(
        create_literal_df(docs.sparkSession, rows, "name string, source_index int")
    )
    doc_sizes = docs.select(
        row_key(_source_column()).alias(ROW_KEY),
        "doc_id",
        _source_column().alias("source"),
        F.regexp_count(text(), F.lit(_WORD_PATTERN)).cast("bigint").alias("size"),
    )
    deduplicated = doc_sizes.groupBy(*doc_sizes.columns).agg(
        F.count("*").alias("copies")
    )
    return deduplicated.join(
        source_lookup, F.col("source").eqNullSafe(F.col("name")), "left"
    ).drop("name")


def _plan_sources(
    members: DataFrame, weights: list[float], volume: float, max_epochs: float
) -> list[dict]:
    """Compute each source's size, target, and the ranges (``runs``) that split it across tasks."""
    row_counts = [0] * len(weights)
    sizes = [0] * len(weights)
    by_source = members.filter("source_index IS NOT NULL").groupBy("source_index")
    for index, num_rows, num_words in by_source.agg(
        F.count("*"), F.expr("sum(size * copies)")
    ).collect():
        row_counts[index], sizes[index] = num_rows, num_words
    target_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(members.sparkSession)
    rows_per_range = max(1, ceil(sum(row_counts) / target_ranges))
    plan, word_offset, range_offset = [], 0, 0
    for index, target in enumerate(
        compute_source_targets(sizes, weights, volume, max_epochs)
    ):
        whole_epochs, extra_words = divmod(target, sizes[index] or 1)
        num_ranges = ceil(row_counts[index] / rows_per_range)
        plan.append(
            {
                "source_index": index,
                "source_size": sizes[index],
                "target": float(target),
                "words_before": word_offset,
                "first_run": range_offset,
                "runs": num_ranges,
                "whole_epochs": whole_epochs,
                "extra_words": float(extra_words),
            }
        )
        word_offset = word_offset + sizes[index]
        range_offset = range_offset + num_ranges
    return plan


def _assign_blocks(members: DataFrame, seed: int) -> DataFrame:
    """Order each source's documents randomly and assign each to the ``block`` where it starts."""
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), ROW_KEY), 32)
    range_id = F.col("first_run") + F.shiftright(F.col("lot") * F.col("runs"), 32).cast(
        "int"
    )
    keyed = members.withColumns({"lot": sort_key, "words": F.expr("size * copies")})
    keyed = keyed.withColumn("run", range_id)
    word_offset = exclusive_prefix_sum(
        keyed, F.col("words"), "run", ["lot", ROW_KEY]
    ) - F.col("words_before")
    block_expr = "least(start div width, blocks - 1) AS block"
    return keyed.withColumn("start", word_offset).selectExpr(
        ROW_KEY, "words", "source_index", block_expr
    )


def _count_last_epoch_draws(
    block_assignments: DataFrame, plan_df: DataFrame, seed: int
) -> DataFrame:
    """Count the blocks each source needs from its final partial epoch to best match its target."""

    @F.arrow_udf("bigint")
    def get_draw_position(
        block: pa.Array, blocks: pa.Array, source: pa.Array, epoch: pa.Array
    ) -> pa.Array:
        keys = permutation_keys(seed, source.to_numpy(), epoch.to_numpy())
        return pa.array(
            permute(block.to_numpy(), blocks.to_numpy(), keys, inverse=True)
        )

    block_positions = materialize(
        block_assignments.groupBy("source_index", "block")
        .agg(F.sum("words").alias("words"))
        .join(plan_df, "source_index")
        .withColumn(
            "turn", get_draw_position("block", "blocks", "source_index", "whole_epochs")
        )
        .withColumn("run", F.expr("first_run + int(turn * runs div blocks)"))
    )
    word_offset = exclusive_prefix_sum(
        block_positions, F.col("words"), "run", ["turn"]
    ) - F.col("words_before")
    selected = block_positions.withColumn("start", word_offset).filter(
        "start + words / 2 < extra_words"
    )
    return selected.groupBy("source_index").agg(F.max("turn") + 1)


def _draw_blocks(
    quotas: np.ndarray, blocks: np.ndarray, shards: int, seed: int, batches: Batches
) -> Batches:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        offsets, remaining = compute_shard_quotas(quotas, shard, shards, seed)
        while remaining.any():
            batch_counts = np.diff(
                np.minimum(np.cumsum(remaining), _DRAWS_PER_BATCH), prepend=0
            )
            draw_indices, sources = expand_ranges(offsets, batch_counts)
            offsets = offsets + batch_counts
            remaining = remaining - batch_counts
            epochs, positions = np.divmod(draw_indices, blocks[sources])
            yield pa.record_batch(
                {
                    "source_index": sources.astype(np.int32),
                    "block": permute(
                        positions,
                        blocks[sources],
                        permutation_keys(seed, sources, epochs),
                    ),
                    "epoch": epochs.astype(np.int32),
                    "mix_shard": np.full(len(sources), shard, np.int32),
                }
            )
