import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from lidwise.llm.mixing import (
    mix_sources,
    permutation_keys,
    permute,
    compute_shard_quotas,
    compute_source_targets,
)
from tests.llm.corpora import (
    make_corpus_df,
    make_document,
    make_edge_case_rows,
    generate_text,
    split_words,
)

WEIGHTS = {"books": 5, "code": 2, "web": 1, None: 5}


def make_mixed_source_rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["books", "code", "web", None, "unwanted"], [2, 8, 9, 1, 1], k=600
    )
    rows = [
        make_document(n, generate_text(n, rng.randint(1, 200)), source=s)
        for n, s in enumerate(sources)
    ]
    return rows + make_edge_case_rows()


def reference_targets(sizes: list[int], weights: list[int]) -> list[Fraction]:
    """Allocate 1.5x the total words by weight, redistributing any excess over 2x a source's size."""
    capped: set[int] = set()
    while True:
        remaining_words = Fraction(3, 2) * sum(sizes) - sum(
            2 * sizes[n] for n in capped
        )
        words_per_weight = remaining_words / sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        over_cap = {
            n
            for n, size in enumerate(sizes)
            if words_per_weight * weights[n] > 2 * size
        }
        if over_cap <= capped:
            return [
                min(2 * size, words_per_weight * weight)
                for size, weight in zip(sizes, weights)
            ]
        capped |= over_cap


def reference_ledger(rows: list[dict], num_shards: int, block_words: int) -> Counter:
    """Compute ``(doc_id, size, source_size, target, taken, source, shards)`` by listing all blocks."""

    def hash_document(doc_id, text, source) -> int:
        id_hash = (
            42 if doc_id is None else xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        )
        content_hash = xxh64_intdigest(text.encode(), 42)
        content_hash = (
            content_hash
            if source is None
            else xxh64_intdigest(source.encode(), content_hash)
        )
        combined_hash = xxh64_intdigest(bytes(4), 42)
        for component in (id_hash, content_hash):
            combined_hash = xxh64_intdigest(
                component.to_bytes(8, "little"), combined_hash
            )
        return combined_hash

    row_counts = Counter(
        (row["doc_id"], row["text"] or "", row["source"]) for row in rows
    )
    word_counts = {
        key: len(split_words(key[1])) * count for key, count in row_counts.items()
    }
    sorted_keys = sorted(row_counts, key=lambda key: hash_document(*key))
    streams = [[key for key in sorted_keys if key[2] == source] for source in WEIGHTS]
    sizes = [sum(map(word_counts.get, stream)) for stream in streams]
    targets = reference_targets(sizes, list(WEIGHTS.values()))
    sampled_blocks = []
    for source_index, (stream, size, target) in enumerate(zip(streams, sizes, targets)):
        block_size = min(block_words, size // 256)
        blocks = [[] for _ in range(-(-size // block_size))]
        for key, start in zip(
            stream, accumulate(map(word_counts.get, stream), initial=0)
        ):
            blocks[min(start // block_size, len(blocks) - 1)].append(key)
        epochs, positions = np.divmod(np.arange(2 * len(blocks)), len(blocks))
        epoch_keys = permutation_keys(0, np.full_like(epochs, source_index), epochs)
        shuffled_blocks = [
            blocks[n]
            for n in permute(
                positions, np.full_like(positions, len(blocks)), epoch_keys
            )
        ]
        running_totals = list(
            accumulate(
                (sum(map(word_counts.get, block)) for block in shuffled_blocks),
                initial=0,
            )
        )
        candidate_quotas = range(target // size * len(blocks), len(running_totals))
        sampled_blocks.append(
            shuffled_blocks[
                : min(
                    candidate_quotas,
                    key=lambda quota: abs(running_totals[quota] - target),
                )
            ]
        )

    shards_by_doc = defaultdict(tuple)
    quotas = np.array(list(map(len, sampled_blocks)))
    for shard in range(num_shards):
        for shuffled_blocks, offset, count in zip(
            sampled_blocks, *compute_shard_quotas(quotas, shard, num_shards, 0)
        ):
            for key in sum(shuffled_blocks[offset : offset + count], []):
                shards_by_doc[key] += (shard,)
    return Counter(
        (
            key[0],
            doc_size,
            size,
            float(target),
            doc_size * len(shards_by_doc[key]),
            key[2],
            shards_by_doc[key],
        )
        for stream, size, target in zip(streams, sizes, targets)
        for key in stream
        for doc_size in [len(split_words(key[1]))] * row_counts[key]
    )


def test_ledger_matches_reference_block_sampling(spark):
    rows = make_mixed_source_rows()
    ledger_df = mix_sources(
        make_corpus_df(spark, rows), WEIGHTS, 1.5, 2, shards=5, block_words=300
    ).ledger()
    actual = ledger_df.filter("source_size IS NOT NULL").collect()
    assert Counter(
        (*row[:-1], tuple(row.shards)) for row in actual
    ) == reference_ledger(rows, 5, 300)


@pytest.mark.parametrize(("volume", "taken"), [(0.375, 10), (0.376, 20)])
def test_excludes_block_when_midpoint_equals_target(spark, volume, taken):
    docs_df = make_corpus_df(
        spark, [make_document(n, generate_text(n, 10)) for n in range(4)]
    )
    mixture = mix_sources(docs_df, {"web": 1}, volume)
    assert sum(row.taken for row in mixture.ledger().collect()) == taken
    assert mixture.unordered().count() == taken // 10


def test_source_targets_redistribute_excess_above_cap():
    assert compute_source_targets([100, 300, 600], [5, 2, 1], 1.5, 2) == [200, 600, 700]
    assert compute_source_targets([400, 400], [3, 1], 1, 2) == [600, 200]
    assert compute_source_targets([10, 0, 10], [1, 1, 0], 5, 2) == [20, 0, 0]


@settings(deadline=None)
@given(st.lists(st.integers(0, 500), min_size=1, max_size=5), st.integers(1, 13))
def test_shard_quotas_are_balanced_and_sum_to_source_quotas(quotas, num_shards):
    allocated = np.zeros(len(quotas), np.int64)
    shard_sizes = []
    for shard in range(num_shards):
        offsets, counts = compute_shard_quotas(
            np.array(quotas), shard, num_shards, seed=3
        )
        assert offsets.tolist() == allocated.tolist()
        allocated += counts
        shard_sizes.append(counts.sum())
    assert allocated.tolist() == quotas and max(shard_sizes) - min(shard_sizes) <= 1


def test_shard_quotas_have_hypergeometric_mean_and_variance():
    samples = [
        compute_shard_quotas(np.array([300, 700]), 2, 5, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(samples) == pytest.approx(60, abs=0.5)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_invertible_permutation(size):
    sizes = np.full(size, size)
    keys = np.full(size, 7, np.uint64)
    permutation = permute(np.arange(size), sizes, keys).tolist()
    assert permute(np.array(permutation), sizes, keys, inverse=True).tolist() == list(
        range(size)
    )
    assert sorted(permutation) == list(range(size))
    assert size < 16 or permutation != sorted(permutation)


def test_mixture_meets_targets_and_matches_ledger(spark):
    rows = make_mixed_source_rows()
    mixture = mix_sources(
        make_corpus_df(spark, rows), WEIGHTS, 1.5, 2, shards=4, block_words=300
    )
    ledger = mixture.ledger().toArrow().to_pylist()
    mixed_rows = mixture.documents().toArrow().to_pylist()
    assert Counter((row["doc_id"], row["size"]) for row in ledger) == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in rows
    )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in ledger)
    sizes = [
        sum(row["size"] for row in ledger if row["source"] == source)
        for source in WEIGHTS
    ]
    targets = compute_source_targets(sizes, list(WEIGHTS.values()), 1.5, 2)
    for source, size, target in zip(WEIGHTS, sizes, targets):
        source_rows = [row for row in ledger if row["source"] == source]
        sampled_words = sum(row["taken"] for row in source_rows)
        assert {(row["source_size"], row["target"]) for row in source_rows} == {
            (size, float(target))
        }
        assert (
            abs(sampled_words - target) <= max(row["size"] for row in source_rows) / 2
        )
        assert sampled_words == sum(
            len(split_words(row["text"]))
            for row in mixed_rows
            if row["source"] == source
        )
    assert "unwanted" not in {row["source"] for row in mixed_rows}
    sort_keys = [(row["mix_shard"], row["mix_order"]) for row in mixed_rows]
    assert sort_keys == sorted(sort_keys)
    assert len({(row["mix_shard"], row["source"]) for row in mixed_rows}) == 16


def test_sampling_depends_on_seed_but_not_row_order_or_shard_count(spark):
    def collect_sample(rows, **options):
        ledger_df = mix_sources(
            make_corpus_df(spark, rows), WEIGHTS, 0.5, **options
        ).ledger()
        return Counter(ledger_df.select("doc_id", "taken").collect())

    rows = make_mixed_source_rows()
    assert (
        collect_sample(rows[::-1], shards=3)
        == collect_sample(rows)
        != collect_sample(rows, seed=1)
    )
