"""Cluster near-duplicates by SimHash with multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints differ in at most ``d`` bits, one of their ``m`` segments differs in at most
``d // m``. Each segment has a hash table. A fingerprint probes it at every value within that
Hamming radius, and the candidates are verified on all 64 bits. Wide segments keep the tables sparse
for billions of documents, where exact matching on narrow segments would fill every cell.

Tables that grow with the corpus use sort-merge joins. Spark estimates an exploded table's size from
its source, and would otherwise collect dozens of probes per document on the driver for a broadcast.
"""

from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidwise.llm.components import connected_components
from lidwise.llm.corpus import (
    ROW_KEY,
    join_results,
    literal_array,
    row_key,
    get_shuffle_partitions,
    unique_column_name,
)
from lidwise.llm.texts import as_bytes, map_texts
from lidwise.scratch import materialize

_SEED = 42


def group_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Add each text's SimHash ``fingerprint`` and its near-duplicate cluster's ``component_id``.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in over half of the shingles' XXH64 hashes; a tie gives 0. A text shorter than a shingle counts
    as one shingle. All fingerprint pairs within Hamming distance ``max_distance`` are linked, with
    no false negatives, and ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null and empty texts have fingerprint 0 and are linked normally. Long texts are not truncated.
    Duplicate rows share a cluster, and a cluster whose ids are all null has a null ``component_id``.
    Existing columns with these names are overwritten. Empty input gives empty output.
    """
    clusters = _group_near_duplicates(docs, shingle_words, max_distance)
    labels = clusters.selectExpr(
        ROW_KEY, "fingerprint", "leader.doc_id AS component_id"
    )
    return join_results(docs, labels.hint("merge"))


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per ``group_near_copies`` cluster, with columns unchanged.

    Keeps the row with the smallest id. Null ids sort last, and ties are broken by the text's hash.
    """
    # Join on two top-level columns. A struct key would be cast for the join, and the window would
    # then shuffle the texts a second time.
    *key_cols, row_number_col = (
        unique_column_name(docs, name) for name in ("kept_key", "kept_content", "copy")
    )
    clusters = _group_near_duplicates(docs, shingle_words, max_distance)
    leaders = (
        clusters.filter(f"{ROW_KEY} = leader.{ROW_KEY}")
        .select(f"{ROW_KEY}.*")
        .toDF(*key_cols)
    )
    return (
        docs.withColumns(dict(zip(key_cols, (row_key()["id"], row_key()["content"]))))
        .join(leaders.hint("merge"), key_cols, "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(*key_cols, row_number_col)
    )


def find_near_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, page_size: int = 512
) -> DataFrame:
    """Return all fingerprint pairs within ``max_distance`` as ``node`` and ``neighbours`` rows.

    To limit skew, cells with over ``page_size`` fingerprints are split into pages across tasks.
    """
    num_segments = min(max(2, max_distance // 2 + 1), 4)
    bounds = [64 * index // num_segments for index in range(num_segments + 1)]
    # A cell id has the segment index in its high 32 bits and the segment value in its low 32 bits.
    cells = [
        F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << high - low) - 1)
        + (index << 32)
        for index, (low, high) in enumerate(pairwise(bounds))
    ]
    flip_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // num_segments + 1)
        for bits in combinations(range(-(-64 // num_segments)), radius)
    ]
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*cells)).alias("cell")
    )
    page_counts = entries.groupBy("cell").agg(
        F.ceil(F.count("*") / page_size).alias("pages")
    )
    skewed_cells = materialize(page_counts.filter("pages > 1"))
    num_pages = F.coalesce("pages", F.lit(1))
    hash_table = (
        entries.join(skewed_cells, "cell", "left")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), num_pages).alias("page"))
        .agg(F.collect_list("fingerprint").alias("fetched"))
    )
    # Probe only from the higher cell to the lower, so each pair of cells is compared once.
    probes = (
        entries.selectExpr("fingerprint AS node", "cell AS home")
        .withColumn("flip", F.explode(literal_array(flip_masks)))
        .withColumn("cell", F.expr("home ^ flip"))
        .filter("cell <= home")
        .join(skewed_cells, "cell", "left")
        .select(
            "node", "cell", F.explode(F.sequence(F.lit(0), num_pages - 1)).alias("page")
        )
    )
    neighbours_expr = f"filter(fetched, other -> bit_count(other ^ node) BETWEEN 1 AND {max_distance})"
    candidates = probes.join(hash_table.hint("merge"), ["cell", "page"])
    return candidates.selectExpr("node", f"{neighbours_expr} AS neighbours")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct row's fingerprint, with the id and key of its cluster's ``leader``."""
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "Need shingle_words of 1 or more and a max_distance of 0 to 15"
        )
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words), "bigint"
    ).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(row_key().alias(ROW_KEY), "doc_id", fingerprint).distinct()
    )
    # Salt the final join to spread the rows of a heavily duplicated text across all tasks.
    salt = F.pmod(F.xxhash64(ROW_KEY), get_shuffle_partitions(docs.sparkSession))
    doc_fingerprints = doc_fingerprints.withColumn("salt", salt)
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW_KEY)
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.collect_set("salt").alias("salts")
        )
    )
    roots = connected_components(
        find_near_fingerprints(distinct_fingerprints, max_distance)
    ).hint("merge")
    members = distinct_fingerprints.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    leaders = materialize(
        members.filter("node IS NOT NULL")
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    salted_leaders = members.join(leaders.hint("merge"), "root", "left").select(
        "fingerprint",
        F.explode("salts").alias("salt"),
        F.coalesce("leader", "first").alias("leader"),
    )
    return doc_fingerprints.join(salted_leaders.hint("merge"), ["fingerprint", "salt"])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text_bytes in enumerate(as_bytes(texts)):
        if words := text_bytes.lower().split():
            shifted_words = (
                words[offset:] for offset in range(min(shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted_words))
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            majority_bits[row] = bits.sum(axis=0, dtype=np.int32) > len(hashes) // 2
    return np.packbits(majority_bits).view(np.int64)
