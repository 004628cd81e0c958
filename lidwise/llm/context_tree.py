"""Score documents by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision, conditioned on the byte's earlier
bits, has a context tree over the preceding bytes. A node's weighted probability is the mean of its
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. These
depend only on counts, not on text order, so they can be computed from distributed n-gram counts.

An n-gram packs a context and the next byte into one little-endian integer: the next byte is most
significant, and the oldest context byte least significant. Trees are weighted bottom-up in *tiers*
of two levels. Within a tier at most 65,536 n-grams depend on each other, regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial
from math import lgamma, log, log10, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.llm.corpus import join_results, text
from lidwise.llm.lookup import count_items, sum_over_items
from lidwise.llm.texts import as_bytes, eight_byte_grams
from lidwise.operators.groups import iter_complete_groups
from lidwise.scratch import materialize

# Never occurs in UTF-8. Used to pad the initial context and as the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"
_TIER_COLUMNS = """item bigint, trained bigint, uses bigint,
    evidence array<double>, estimate array<double>, deferred array<double>"""


def score_by_context_tree(
    docs: DataFrame, is_training: Column, depth: int = 4
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows with the fixed model.

    The model encodes a text's UTF-8 bytes (with A-Z lowercased) and an end-of-text marker, using
    contexts of up to ``depth`` bytes. Adds ``score``, the log10 probability of the text, and
    ``bits_per_byte``, its code length divided by its byte count including the marker.

    A null or empty text is scored on the marker alone, and long texts are not truncated. With no
    training rows, every byte costs eight bits. Duplicate rows each count in training and get equal
    scores, regardless of id. Existing columns with the output names are overwritten, and an empty
    corpus produces an empty result.
    """
    if not 0 <= depth <= 6:
        raise ValueError(f"The depth must be 0 to 6 bytes, not {depth}")
    tokenize = partial(_extract_ngrams, depth)
    model = materialize(
        _compute_log_probabilities(
            count_items(docs, is_training, tokenize, "bigint"), depth
        )
    )
    # Compute the length before the join so the text is not shuffled unless selected downstream.
    docs_with_length = docs.withColumn("bits_per_byte", F.octet_length(text()) + 1)
    return join_results(
        docs_with_length, sum_over_items(docs, model, tokenize)
    ).withColumn("bits_per_byte", -F.col("score") / log10(2) / F.col("bits_per_byte"))


def _extract_ngrams(depth: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    padded = b"".join(
        _BOUNDARY_BYTE * depth + raw.lower() + _BOUNDARY_BYTE for raw in as_bytes(texts)
    )
    valid_mask = np.ones(len(padded), bool)
    valid_mask[np.cumsum(sizes + depth)[:, None] - np.arange(1, depth + 1)] = False
    ngrams = eight_byte_grams(padded + bytes(7)) & np.uint64((1 << 8 * (depth + 1)) - 1)
    return pa.array(ngrams[valid_mask].view(np.int64)), sizes


def _compute_log_probabilities(counts_df: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram's ``uses`` and ``score``, where ``score`` is log10 P(byte | context)."""
    tiers = []
    ngrams_df = counts_df.withColumn("evidence", F.array_repeat(F.lit(0.0), 8))
    for deepest in range(depth, -1, -2):
        top = max(0, deepest - 1)
        subtree = F.shiftright("item", 8 * (deepest - top)) % (1 << 8 * top)
        tier_df = materialize(
            ngrams_df.withColumn("subtree", subtree)
            .repartition("subtree")
            .sortWithinPartitions("subtree", "item")
            .mapInArrow(
                partial(_compute_tier_weights, deepest, top, depth), _TIER_COLUMNS
            )
        )
        tiers.append(tier_df)
        ngrams_df = tier_df.groupBy(F.shiftright("item", 16).alias("item")).agg(
            F.sum("trained").alias("trained"),
            F.sum("uses").alias("uses"),
            F.array(*(F.sum(F.col("evidence")[bit]) for bit in range(8))).alias(
                "evidence"
            ),
        )

    mixture_df = tiers.pop()
    for tier_df in reversed(tiers):
        parent_df = mixture_df.selectExpr(
            "item AS shorter", "estimate AS settled", "deferred AS share"
        )
        mixture_df = tier_df.join(
            parent_df, F.shiftright("item", 16) == F.col("shorter")
        ).select(
            "item",
            "uses",
            _per_bit_array("settled[{0}] + share[{0}] * estimate[{0}]").alias(
                "estimate"
            ),
            _per_bit_array("share[{0}] * deferred[{0}]").alias("deferred"),
        )
    score = sum(F.log10(F.col("estimate")[bit]) for bit in range(8))
    return mixture_df.select("item", "uses", score.alias("score"))


def _per_bit_array(expr_template: str) -> Column:
    return F.array(*(F.expr(expr_template.format(bit)) for bit in range(8)))


def _compute_tier_weights(
    deepest: int, top: int, leaf_depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute node weights from depth ``deepest`` up to ``top`` for each bit of the predicted byte.

    At depth ``top``, a bit's probability is ``estimate`` plus ``deferred`` times its probability
    in the tier below. ``evidence`` is the log weighted probability of each node at ``top``, split
    evenly across its n-grams so that the parent can recover it with a sum.
    """
    for rows, _ in iter_complete_groups(batches, ["subtree"]):
        ngram = rows["item"].to_numpy()[:, None]
        count = rows["trained"].to_numpy().repeat(8)
        evidence = pc.list_flatten(rows["evidence"]).to_numpy()
        byte = ngram >> 8 * deepest
        bits_left = np.arange(8, 0, -1)
        decision = (byte + 256) >> bits_left
        is_one = (byte >> (bits_left - 1)).ravel() & 1
        estimate, deferred = 0.0, 1.0
        for depth in range(deepest, top - 1, -1):
            context = (ngram >> 8 * (deepest - depth)) % (1 << 8 * depth)
            _, node, node_sizes = np.unique(
                (context << 8 | decision).ravel(),
                return_inverse=True,
                return_counts=True,
            )
            bit_counts = np.bincount(
                2 * node + is_one, count, 2 * len(node_sizes)
            ).reshape(-1, 2)
            log_kt = _log_kt(bit_counts)
            if depth == leaf_depth:
                log_weighted, weight = log_kt, np.ones(len(node))
            else:
                log_weighted = np.logaddexp(log_kt, np.bincount(node, evidence)) - log(
                    2
                )
                weight = np.exp(np.minimum(log_kt - log(2) - log_weighted, 0))[node]
            kt = (bit_counts[node, is_one] + 0.5) / (bit_counts.sum(axis=1)[node] + 1)
            estimate = weight * kt + (1 - weight) * estimate
            deferred = (1 - weight) * deferred
            evidence = (log_weighted / node_sizes)[node]
        tier = rows.select(["item", "trained", "uses"])
        offsets = np.arange(0, len(count) + 1, 8, dtype=np.int32)
        for name, values in (
            ("evidence", evidence),
            ("estimate", estimate),
            ("deferred", deferred),
        ):
            tier = tier.append_column(name, pa.ListArray.from_arrays(offsets, values))
        yield from tier.combine_chunks().to_batches()


def _log_kt(bit_counts: np.ndarray) -> np.ndarray:
    """Return the log KT probability of each sequence from its counts of zeros and ones."""
    return (
        _log_gamma(bit_counts + 0.5).sum(axis=1)
        - _log_gamma(bit_counts.sum(axis=1) + 1)
        - log(pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([lgamma(value) for value in distinct])[inverse].reshape(
        values.shape
    )
