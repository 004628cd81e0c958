"""Queries that run each corpus operator with production settings on a data directory.

The directory contains ``documents.parquet`` and, for queries that need them, ``benchmark.parquet``
and ``embeddings.parquet``. Document queries return one row per document.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidwise.llm import licenses
from lidwise.llm.context_tree import score_by_context_tree
from lidwise.llm.corpus import text
from lidwise.llm.decontamination import find_contamination
from lidwise.llm.license_templates import COMMON_NAMES
from lidwise.llm.mixing import MAX_SOURCES, Mixture, mix_sources
from lidwise.llm.pivot_search import build_pivot_index, quantise
from lidwise.llm.prefix_trie import build_prefix_trie
from lidwise.llm.repetition import evaluate_repetition
from lidwise.llm.secret_scan import (
    build_corpus_dictionary,
    scan_secrets,
    train_secret_filter,
)
from lidwise.llm.sharding import shard_by_curve, stored_size
from lidwise.llm.simhash import group_near_copies
from lidwise.llm.suffix_dedup import remove_repeats
from lidwise.llm.token_counts import count_tokens
from lidwise.llm.unigram import score_by_word_frequency

SHARDS = 8
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARDS = 64
CONTEXT_TOKENS = 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5 times the size of the corpus, with at most two epochs per source.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources, sorted by code point with nulls last.
    """
    sources = docs.select(F.col("source").cast("string")).distinct()
    # Collect one over the limit so that too many sources raise an error instead of being dropped.
    source_rows = (
        sources.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    weights = {
        name: weight for (name,), weight in zip(source_rows, cycle(SOURCE_WEIGHTS))
    }
    return mix_sources(docs, weights, volume=1.5, max_epochs=2, shards=MIX_SHARDS)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating 200-byte substrings removes from each document."""
    removed_bytes = F.expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeats(read_table(spark, data_dir), length=200).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, clustered by metadata."""
    docs = read_table(spark, data_dir).withColumns(
        {"size": stored_size(), "text_crc32": F.crc32(text().cast("binary"))}
    )
    return shard_by_curve(docs, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def mixture_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and target shards in the standard mixture."""
    ledger = build_standard_mixture(read_table(spark, data_dir)).ledger()
    return ledger.withColumn(
        "shards", F.array_join(F.col("shards").cast("array<string>"), ",")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filters."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_repetition(read_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "line_coverage", "ngram_coverage"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses in each document. Base columns cover only the three ``COMMON_NAMES``."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    word_count = F.regexp_count(text(), F.lit(licenses.WORD_PATTERN)).cast("bigint")
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(COMMON_NAMES)
    )
    return licenses.scan_licenses(
        read_table(spark, data_dir).withColumn("n_words", word_count)
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context tree model and a unigram model.

    Both models are trained on the 80% of documents that are not held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_table(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    is_training = ~F.col("held_out")
    scored = score_by_word_frequency(
        score_by_context_tree(docs, is_training), is_training
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and BPE tokens, and flag those exceeding the context window."""
    return count_tokens(read_table(spark, data_dir)).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and maximum containment."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Locate secrets in each document using a random forest trained on labelled ``findings``."""
    return scan_secrets(
        docs, train_secret_filter(findings, build_corpus_dictionary(docs))
    ).select(
        "doc_id",
        (F.size("secrets") > 0).alias("has_secret"),
        "n_candidates",
        F.size("secrets").cast("bigint").alias("n_secrets"),
        F.to_json("secrets").alias("secrets"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its near-duplicate group."""
    groups = group_near_copies(
        read_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def find_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantise("embedding", 256).alias("embedding"))
    return build_pivot_index(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Report each conversation prefix and its subtree's cache savings, at one token per byte."""
    nodes = build_prefix_trie(turns, conversations).with_end_digests()
    count_exprs = ["n_convs", "n_children", "n_leaves", "saved_bytes AS saved_tokens"]
    return nodes.selectExpr(
        "conv_id", "depth", "parent_conv_id", *count_exprs, "ends_sha256"
    )


def _text_byte_length() -> Column:
    return F.octet_length(text()).cast("bigint")
