from collections import Counter, defaultdict
from functools import cache, partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lidwise.llm.context_tree import _extract_ngrams, score_by_context_tree
from lidwise.llm.lookup import (
    MAX_BROADCAST_BYTES,
    _compute_partial_counts,
    _build_index_lookup,
)
from lidwise.llm.unigram import _tokenize, score_by_word_frequency
from tests.llm.corpora import (
    make_corpus_df,
    make_document,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    collect_and_check_rows,
    split_words,
)


@pytest.fixture
def small_broadcast(spark):
    spark.conf.set(MAX_BROADCAST_BYTES.key, "3000")
    yield
    spark.conf.unset(MAX_BROADCAST_BYTES.key)


def is_training(row):
    return row["doc_id"] is not None and row["doc_id"] % 2 == 0


class SequentialContextTree:
    """Reference context-tree weighting: the original bitwise updates and ratio-based prediction."""

    def __init__(self, depth):
        self.depth = depth
        # Per node: counts of 0 and 1 bits, then the estimated, child and weighted log probabilities.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def grams(self, text):
        padded = b"\xff" * self.depth + lower_ascii(text).encode() + b"\xff"
        return [
            padded[start : start + self.depth + 1]
            for start in range(len(padded) - self.depth)
        ]

    def after(self, ngram):
        """Return the pending node updates and log probability for the n-gram's last byte."""
        updates = {}
        log_prob = 0.0
        bits = f"{ngram[-1]:08b}"
        for bit_index, bit in enumerate(map(int, bits)):
            log_ratio = 0.0
            for start in range(self.depth + 1):
                key = bits[:bit_index], ngram[start:-1]
                *counts, log_estimate, log_children, prev_log_weighted = self.nodes[key]
                log_estimate += log((counts[bit] + 0.5) / (sum(counts) + 1))
                counts[bit] += 1
                log_weighted = (
                    np.logaddexp(log_estimate, log_children + log_ratio) - log(2)
                    if start
                    else log_estimate
                )
                updates[key] = (
                    *counts,
                    log_estimate,
                    log_children + log_ratio,
                    log_weighted,
                )
                log_ratio = log_weighted - prev_log_weighted
            log_prob += log_ratio
        return updates, log_prob


@pytest.mark.parametrize("depth", [1, 4])
def test_context_tree_matches_sequential_reference(spark, small_broadcast, depth):
    rows = [
        make_document(n, generate_text(n, 30).title()) for n in range(12)
    ] + make_edge_case_rows()
    tree = SequentialContextTree(depth)
    for row in filter(is_training, rows):
        for ngram in tree.grams(row["text"]):
            tree.nodes.update(tree.after(ngram)[0])
    log_probability = cache(lambda ngram: tree.after(ngram)[1])
    scored_df = score_by_context_tree(
        make_corpus_df(spark, rows), F.col("doc_id") % 2 == 0, depth
    )
    for row in collect_and_check_rows(scored_df, rows):
        ngrams = tree.grams(row["text"])
        expected = sum(map(log_probability, ngrams))
        assert row["score"] == pytest.approx(expected / log(10), rel=1e-8)
        assert row["bits_per_byte"] == pytest.approx(
            -expected / log(2) / len(ngrams), rel=1e-8
        )
        if row["doc_id"] in (9004, 9005):
            assert (row["bits_per_byte"] < 3) == (row["doc_id"] == 9005)


def test_untrained_context_tree_scores_eight_bits_per_byte(spark):
    docs_df = make_corpus_df(spark, [make_document(1, "abab"), make_document(2, None)])
    scored_df = score_by_context_tree(docs_df, F.lit(False), depth=2)
    assert [row.bits_per_byte for row in scored_df.collect()] == pytest.approx([8, 8])


def test_word_frequency_scores_match_brute_force(spark, small_broadcast):
    def tokenize(row):
        return [*split_words(lower_ascii(row["text"])), None]

    rows = [
        make_document(n, generate_text(n // 3, 40).title() + " É é") for n in range(30)
    ] + make_edge_case_rows()
    train_counts = Counter(
        token for row in filter(is_training, rows) for token in tokenize(row)
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    scored_df = score_by_word_frequency(
        make_corpus_df(spark, rows), F.col("doc_id") % 2 == 0
    )
    for row in collect_and_check_rows(scored_df, rows):
        counts = [train_counts[token] for token in tokenize(row)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            np.count_nonzero(counts),
        )
        assert row["train_tokens"] == train_counts.total()
        assert row["base_score"] == pytest.approx(
            sum(log10((c + 0.5) / smoothed_total) for c in counts)
        )


@pytest.mark.parametrize(
    "split", [_tokenize, partial(_extract_ngrams, 2)], ids=["words", "grams"]
)
@pytest.mark.parametrize("flush_at", [1, 700, 1 << 20])
def test_partial_counts_sum_to_totals_for_any_flush_threshold(split, flush_at):
    rows = [
        {"text": generate_text(n % 11, n), "training": n % 3 > 0} for n in range(60)
    ]
    expected, actual = Counter(), Counter()
    for row in rows:
        for item in split(pa.array([row["text"]]))[0].to_pylist():
            expected.update({(item, "uses"): 1, (item, "trained"): row["training"]})
    for batch in _compute_partial_counts(
        split, iter(pa.Table.from_pylist(rows).to_batches(7)), flush_at
    ):
        for item, train_count, total_count in zip(*batch.to_pydict().values()):
            actual.update({(item, "uses"): total_count, (item, "trained"): train_count})
    assert actual == expected


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), unique=True), st.integers(0, 30))
def test_integer_lookup_returns_index_or_minus_one(items, num_indexed):
    lookup = _build_index_lookup(pa.chunked_array([items[:num_indexed]], pa.int64()))
    expected = [index if index < num_indexed else -1 for index in range(len(items))]
    assert lookup(pa.array(items * 2, pa.int64())).tolist() == expected * 2
