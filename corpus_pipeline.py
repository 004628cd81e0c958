"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one. All but the last return the ``documents``
schema, and extra input columns are dropped to avoid name collisions. Long texts are never
truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidwise.llm.corpus import ROW_KEY, row_key
from lidwise.llm.decontamination import find_contamination
from lidwise.llm.queries import SHARDS, read_table, build_standard_mixture
from lidwise.llm.repetition import evaluate_repetition
from lidwise.llm.sharding import shard_by_curve, stored_size
from lidwise.llm.simhash import drop_near_copies
from lidwise.scratch import materialize, materialize_result

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SHARD_POSITION_COLUMNS = ["curve_index", "shard", "slot"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have under 50 words, including null and empty texts.

    Nulls in other columns have no effect, and duplicate rows are all kept or all dropped.
    """
    return evaluate_repetition(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster (Hamming distance up to 3).

    Duplicate rows collapse to one row, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_copies(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% or more of a benchmark item's five-word shingles.

    Null and empty texts are kept, and other nulls have no effect. Duplicate rows are all kept or
    all dropped.
    """
    checked_df = find_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return checked_df.filter(F.size("leaks") == 0).select(COLUMNS)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture. Each document appears zero, one or two times.

    Null is treated as a separate source, a null text has no words, and duplicate rows are sampled
    together. A block is excluded if it would overshoot its source's target by exactly the current
    shortfall.
    """
    return build_standard_mixture(docs.select(COLUMNS)).unordered()


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``curve_index``, ``shard`` and ``slot`` by language, length and a salt.

    Each copy of a row gets its own salt, which spreads all sources across the shards and separates
    duplicates. Positions are computed on a narrow projection to avoid repeatedly shuffling the
    texts. Null metadata sorts first, a null text is treated as empty, and ties on the curve are
    broken by a hash of the salt.
    """
    key_expr = row_key(F.to_json(F.struct("lang", "source", "n_chars")))
    keyed_df = docs.select(*COLUMNS, key_expr.alias(ROW_KEY))
    salted_df = (
        keyed_df.groupBy(ROW_KEY, "lang", "n_chars", stored_size().alias("size"))
        .agg(F.sequence(F.lit(1), F.count("*").cast("int")).alias("copies"))
        .select(ROW_KEY, "lang", "n_chars", "size", F.explode("copies").alias("copy"))
        .withColumns({"doc_id": F.xxhash64(ROW_KEY, "copy"), "text": F.lit("")})
    )
    positions_df = shard_by_curve(
        materialize(salted_df), ["doc_id", "n_chars", "lang"], SHARDS, F.col("size")
    )
    return (
        keyed_df.dropDuplicates([ROW_KEY])
        .join(positions_df[[ROW_KEY, *SHARD_POSITION_COLUMNS]], ROW_KEY)
        .drop(ROW_KEY)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder.

    A stage's intermediate tables are deleted as soon as its result is materialized.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
