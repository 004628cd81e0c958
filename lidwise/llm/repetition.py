"""Quality filters that reject documents with excessive internal repetition."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.llm.corpus import with_struct_fields
from lidwise.llm.texts import GOLDEN_GAMMA, map_texts, splitmix64, split_words

# Maximum fraction of a text covered by duplicate n-grams, keyed by n. For n >= 5 these are twice
# the thresholds in Rae et al. (2021), because the first occurrence is also counted here.
NGRAM_LIMITS = {3: 0.50, 4: 0.40, 5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WORDS = 3
_METRICS_SCHEMA = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,
    n_repeat_words: bigint, line_coverage: double, ngram_coverage: array<double>>"""


def evaluate_repetition(
    docs: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = 0.4,
    min_words: int = 50,
) -> DataFrame:
    """Compute repetition metrics and flag the documents to keep. Requires no shuffle.

    Words are split on ASCII whitespace and compared exactly. Added columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of ``#*$%&|<>``).
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in trigrams that occur more than once in the text.
    - ``line_coverage`` and ``ngram_coverage``: the fraction of ``word_chars`` in duplicate lines,
      and in duplicate n-grams for each n in ``ngram_limits``, in ascending order of n.
    - ``base_failed``: ``n_words`` is below ``min_words``, or ``n_repeat_words`` is over half of it.
    - ``kept``: the base check passed and every coverage value is at or below its limit.

    All metrics are zero for null or empty text. Each row is evaluated independently and in full,
    regardless of ID or length. Existing columns with these names are overwritten, and empty input
    produces empty output.
    """
    lengths = sorted(ngram_limits)
    if not lengths or lengths[0] < 2:
        raise ValueError(f"Need n-gram lengths of 2 or more, not {lengths}")
    metrics_df = with_struct_fields(
        docs, map_texts(partial(_compute_metrics, lengths), _METRICS_SCHEMA)
    )
    base_failed = (F.col("n_words") < min_words) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    passes_filters = ~base_failed & (F.col("line_coverage") <= line_limit)
    for index, length in enumerate(lengths):
        passes_filters &= F.col("ngram_coverage")[index] <= ngram_limits[length]
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filters})


def _compute_metrics(lengths: list[int], texts: pa.Array) -> pa.StructArray:
    def sum_per_doc(
        doc_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_idx, weights, len(texts)).astype(np.int64)

    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten()
    line_doc_idx = pc.list_parent_indices(lines_per_doc).to_numpy()
    words, word_line_idx = split_words(lines)
    word_doc_idx = line_doc_idx[word_line_idx]
    word_lengths = pc.utf8_length(words).to_numpy()
    word_chars = sum_per_doc(word_doc_idx, word_lengths)

    line_hashes = _hash_strings_per_text(lines, line_doc_idx)
    is_duplicate_line = np.bincount(word_line_idx, minlength=len(lines)) > 0
    is_duplicate_line[np.unique(line_hashes, return_index=True)[1]] = False

    def compute_coverage(mask: np.ndarray) -> np.ndarray:
        return sum_per_doc(word_doc_idx[mask], word_lengths[mask]) / np.maximum(
            word_chars, 1
        )

    max_length = max(*lengths, _REPEAT_WORDS)
    ngram_masks = dict(
        _duplicate_ngram_masks(
            _hash_strings_per_text(words, word_doc_idx), word_doc_idx, max_length
        )
    )
    ngram_coverage = np.column_stack(
        [compute_coverage(ngram_masks[length]) for length in lengths]
    )
    metrics = {
        "n_words": sum_per_doc(word_doc_idx),
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN),
        "n_dup_lines": sum_per_doc(line_doc_idx[is_duplicate_line]),
        "n_repeat_words": sum_per_doc(word_doc_idx[ngram_masks[_REPEAT_WORDS]]),
        "line_coverage": compute_coverage(_is_duplicated(line_hashes)[word_line_idx]),
        "ngram_coverage": pa.FixedSizeListArray.from_arrays(
            ngram_coverage.ravel(), len(lengths)
        ),
    }
    return pa.record_batch(metrics).to_struct_array()


def _duplicate_ngram_masks(
    hashes: np.ndarray, doc_idx: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n, mask)`` for each n >= 2, marking words in n-grams repeated within their text.

    Each n-gram's rolling hash extends that of its first n - 1 words. An n-gram can only be a
    duplicate if that prefix is, so non-repetitive text is pruned after an iteration or two.
    """
    doc_ends = np.cumsum(np.bincount(doc_idx))[doc_idx]
    starts = np.arange(len(hashes))
    rolling_hashes = hashes
    for length in range(2, max_length + 1):
        in_bounds = starts + length <= doc_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * GOLDEN_GAMMA + hashes[starts + length - 1]
        )
        is_duplicate = _is_duplicated(rolling_hashes)
        starts = starts[is_duplicate]
        rolling_hashes = rolling_hashes[is_duplicate]
        mask = np.zeros(len(hashes), bool)
        for offset in range(length):
            mask[starts + offset] = True
        yield length, mask


def _hash_strings_per_text(strings: pa.Array, doc_idx: np.ndarray) -> np.ndarray:
    """Return hashes that match if and only if the strings are equal and from the same text."""
    return splitmix64(doc_idx << 32 | strings.dictionary_encode().indices.to_numpy())


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
