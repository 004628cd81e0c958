"""Detect credentials in text using broad regexes and a random forest to filter false positives.

The classifier is trained on manually labelled candidates. Its features are the candidate's length,
character class transitions, dictionary word coverage, document path tokens and context words. The
dictionary can be a table of any size, because candidate substrings are looked up with a join.
Candidates are materialized in the shared scratch directory, so it needs the same access controls
as the corpus itself.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidwise.llm.corpus import ROW_KEY, join_results, bounded_sample, row_key, text
from lidwise.llm.lookup import count_items
from lidwise.llm.texts import as_strings, map_texts, split_words
from lidwise.scratch import materialize

# Each alternative captures the candidate in its only group.
_CANDIDATE_PATTERN = re.compile(
    r"""
    (?<![A-Za-z0-9+/_-]) (?=[A-Za-z0-9+/_-]{16}) (?![A-Z]?[a-z]+\b(?![+/-]))
        ([A-Za-z0-9+/_-]+ (?:\.[A-Za-z0-9_-]{16,})* (?:={1,2}(?![\w"']))?)  # a long run, not a word
    | [:=] [ \t]{0,8} ["'] ([^\s"']{8,}) ["']                               # a quoted value
    | [:=] [ \t]{0,8} (?!//) (?=[A-Za-z]*[0-9]) ([^\s"'@,;]{8,})            # a value with a digit
    | KEY----- \s ([A-Za-z0-9+/=\s]{32,}) (?=-----END)                      # an armoured key
    """,
    re.VERBOSE,
)
_CANDIDATES_SCHEMA = (
    "array<struct<start: int, end: int, value: string, before: string, after: string>>"
)

_CONTEXT_CHARS = 48
_SHORTEST_WORD, _LONGEST_WORD = 4, 16
_WORD_FEATURES = 512


@dataclass(frozen=True)
class SecretFilter:
    """A random forest and its training dictionary. Accepts all candidates if ``forest`` is None."""

    dictionary: DataFrame
    forest: PipelineModel | None

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add the ``probability`` that each row from ``find_candidates`` is a secret."""
        if self.forest is None:
            return candidates.withColumn("probability", F.lit(1.0))
        scored = self.forest.transform(
            _build_features(candidates.drop("probability"), self.dictionary)
        )
        return scored.select(
            "candidate.*", vector_to_array("probability")[1].alias("probability")
        )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate secret, for manual labelling or classification.

    Each row has the ``doc_id``, the ``path`` read from ``path_col``, the ``value`` between the
    character offsets ``start`` and ``end``, and the context ``before`` and ``after`` it.
    """
    return docs.select(
        row_key(F.col(path_col)).alias(ROW_KEY),
        "doc_id",
        F.col(path_col).cast("string").alias("path"),
        F.inline(map_texts(_extract_candidates, _CANDIDATES_SCHEMA)),
    )


def build_corpus_dictionary(docs: DataFrame, min_count: int = 2) -> DataFrame:
    """Build a dictionary with a row per alphabetic ``word`` occurring at least ``min_count`` times.

    Deriving the dictionary from the corpus means it covers the corpus's own languages.
    """
    counts = count_items(docs, F.lit(True), _extract_plain_words, "string")
    return materialize(
        counts.filter(F.col("uses") >= min_count).selectExpr("item AS word")
    )


def train_secret_filter(
    findings: DataFrame,
    dictionary: DataFrame,
    max_findings: int = 100_000,
    num_trees: int = 60,
    seed: int = 0,
) -> SecretFilter:
    """Train a random forest on ``find_candidates`` rows labelled with ``is_secret``.

    At most ``max_findings`` distinct rows are sampled by hash. Unlabelled rows are ignored. If
    either class is missing, no model is trained and the filter accepts all candidates.
    ``dictionary`` has one lowercase ``word`` per row; only words of 4 to 16 letters are used.
    """
    labelled = findings.select("value", "before", "after", "path", "is_secret")
    labelled = materialize(labelled.filter("is_secret IS NOT NULL").distinct())
    sample = bounded_sample(
        labelled, max_findings, F.xxhash64(F.lit(seed), *labelled.columns)
    )
    label = F.col("candidate.is_secret").cast("double").alias("label")
    training_df = materialize(
        _build_features(sample, dictionary).select("shape", "words", label)
    )
    if training_df.select("label").distinct().count() < 2:
        return SecretFilter(dictionary, None)
    stages = [
        HashingTF(
            inputCol="words", outputCol="bag", numFeatures=_WORD_FEATURES, binary=True
        ),
        VectorAssembler(inputCols=["shape", "bag"], outputCol="features"),
        RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=14,
            maxBins=16,
            featureSubsetStrategy="0.2",
            seed=seed,
        ),
    ]
    return SecretFilter(dictionary, Pipeline(stages=stages).fit(training_df))


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates`` and ``secrets``, the candidates with ``probability >= threshold``.

    Secrets are sorted by offset and never overlap. They include the character offsets ``start``
    and ``end`` but not the secret values, so they are safe to pass downstream.

    Null and empty texts have no candidates, long texts are scanned in full, and a null path yields
    no tokens. Duplicate rows and rows with a null ID get the secrets found in their own text.
    Existing columns with these names are overwritten, and empty input produces empty output.
    """
    secret = F.when(
        F.col("probability") >= threshold, F.struct("start", "end", "probability")
    )
    secrets_per_doc = (
        secret_filter.score(find_candidates(docs, path_col))
        .groupBy(ROW_KEY)
        .agg(
            F.size(F.collect_set("start")).cast("bigint").alias("n_candidates"),
            F.sort_array(F.collect_set(secret)).alias("secrets"),
        )
    )
    return (
        join_results(docs, secrets_per_doc, key=row_key(F.col(path_col)))
        .withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0)))
        .withColumn("secrets", F.coalesce("secrets", F.array()))
    )


def redact_secrets(scanned_docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Redact the ``secrets`` found by ``scan_secrets`` from ``text``. Other texts are unchanged."""
    starts = F.array_prepend(F.col("secrets.end"), 0)
    ends = F.array_append(F.col("secrets.start"), F.length(text()))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: text().substr(start + 1, end - start)
    )
    redacted = F.when(F.size("secrets") > 0, F.array_join(clean_segments, placeholder))
    return scanned_docs.withColumn("text", F.coalesce(redacted, "text"))


def _extract_candidates(texts: pa.Array) -> list[list[tuple]]:
    def make_candidate(match: re.Match) -> tuple:
        doc_text, (start, end) = match.string, match.span(match.lastindex)
        before = doc_text[max(0, start - _CONTEXT_CHARS) : start]
        return (
            start,
            end,
            doc_text[start:end],
            before,
            doc_text[end : end + _CONTEXT_CHARS],
        )

    return [
        list(map(make_candidate, _CANDIDATE_PATTERN.finditer(doc_text)))
        for doc_text in as_strings(texts)
    ]


def _extract_plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, doc_idx = split_words(pc.ascii_lower(texts))
    lengths = pc.binary_length(words).to_numpy()
    is_valid = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
    is_valid = is_valid & (lengths >= _SHORTEST_WORD) & (lengths <= _LONGEST_WORD)
    return words.filter(is_valid), np.bincount(doc_idx[is_valid], minlength=len(texts))


def _build_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each row as a ``candidate`` struct with numeric ``shape`` features and context ``words``."""

    @F.arrow_udf("array<double>")
    def compute_transitions(values: pa.Array) -> pa.Array:
        return pa.array(
            map(_char_transition_frequencies, as_strings(values)),
            pa.list_(pa.float64()),
        )

    def tokenize_field(field: str) -> Column:
        # The pattern also splits camelCase identifiers into words.
        field_text = F.nvl(f"candidate.{field}", F.lit(""))
        words = F.regexp_extract_all(field_text, F.lit("[A-Z]?[a-z]+|[A-Z]+"), 0)
        return F.transform(
            words, lambda word: F.concat(F.lit(f"{field}:"), F.lower(word))
        )

    select_exprs = ["struct(*) AS candidate", "monotonically_increasing_id() AS number"]
    indexed_df = materialize(candidates.selectExpr(*select_exprs))
    indexed_df = indexed_df.withColumn("value", F.nvl("candidate.value", F.lit("")))
    coverage = F.expr("nvl(covered, 0) / greatest(length(value), 1)")
    shape_features = F.concat(
        F.array(F.length("value"), coverage), compute_transitions("value")
    )
    preceding_words = F.slice(F.reverse(tokenize_field("before")), 1, 3)
    return indexed_df.join(
        _compute_dictionary_coverage(indexed_df, dictionary), "number", "left"
    ).select(
        "candidate",
        array_to_vector(shape_features).alias("shape"),
        F.concat(
            preceding_words,
            F.slice(tokenize_field("after"), 1, 2),
            tokenize_field("path"),
        ).alias("words"),
    )


def _compute_dictionary_coverage(
    candidates: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count the characters of each value covered by dictionary words, keyed by ``number``."""
    letters_sql = (
        f"regexp_extract_all(lower(value), '(?=([a-z]{{0,{_LONGEST_WORD}}}))')"
    )
    substrings = (
        candidates.selectExpr(
            "number", f"posexplode({letters_sql}) AS (start, letters)"
        )
        .filter(F.length("letters") >= _SHORTEST_WORD)
        .selectExpr(
            "*", f"explode(sequence({_SHORTEST_WORD}, length(letters))) AS size"
        )
        .selectExpr("number", "start", "left(letters, size) AS word")
    )
    window = Window.partitionBy("number").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        substrings.join(dictionary, "word", "semi")
        .groupBy("number", "start")
        .agg(F.max(F.col("start") + F.length("word")).alias("end"))
        .withColumn(
            "added",
            F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0)),
        )
        .groupBy("number")
        .agg(F.sum("added").alias("covered"))
    )


def _char_transition_frequencies(value: str) -> np.ndarray:
    """Return the relative frequency of each transition type between adjacent characters.

    The first 16 types are the ordered pairs of lowercase, uppercase, digit and other. The last two
    are repeated characters and consecutive code points, which indicate placeholder values.
    """
    code_points = np.array([ord(char) for char in value], np.int64)
    classes = np.array(
        [c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in value], np.int64
    )
    pair_counts = np.bincount(4 * classes[:-1] + classes[1:], minlength=16)
    deltas = np.diff(code_points)
    return np.append(pair_counts, [np.sum(deltas == 0), np.sum(deltas == 1)]) / max(
        1, len(deltas)
    )
