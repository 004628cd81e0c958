"""Test the corpus queries on the provided dataset against Python reference implementations."""

import hashlib
import os
import re
import zlib
from collections import Counter
from math import log10
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from lidwise.llm import queries
from tests.llm.test_decontamination import brute_force_matches
from tests.llm.test_sharding import reference_shards


class CorpusDataset:
    """A directory of Parquet tables, with documents and their UTF-8 bytes indexed by ``doc_id``."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.docs = {row["doc_id"]: row for row in self.table("documents")}
        self.raw = {
            doc_id: (row["text"] or "").encode() for doc_id, row in self.docs.items()
        }

    def table(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def run(self, query, schema_prefix: str = "doc_id bigint") -> dict[int, dict]:
        result = query(self.spark, str(self.folder))
        assert ", ".join(map(" ".join, result.dtypes)).startswith(schema_prefix)
        rows = result.toArrow().to_pylist()
        assert sorted(row["doc_id"] for row in rows) == sorted(self.docs)
        return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def given(spark, data_root) -> CorpusDataset:
    return CorpusDataset(spark, data_root / "sf0.01")


def grams(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def test_repeated_strings(given):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    counts = Counter(
        hash(window) for raw in given.raw.values() for window in grams(raw, 200)
    )
    for doc_id, row in given.run(queries.repeated_strings, schema).items():
        removed_mask = np.zeros(len(given.raw[doc_id]), int)
        for start, window in enumerate(grams(given.raw[doc_id], 200)):
            if counts[hash(window)] > 1:
                removed_mask[start : start + 200] = 1
        kept_bytes = np.frombuffer(given.raw[doc_id], np.uint8)[
            removed_mask == 0
        ].tobytes()
        span_count = (np.diff(removed_mask, prepend=0) == 1).sum()
        expected = [
            doc_id,
            len(removed_mask),
            removed_mask.sum(),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        assert list(row.values()) == expected


def test_shard_assignments(given):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint"
    rows = given.run(queries.shard_assignments, schema + ", grown_shard int").values()
    assignments = [
        (row["shard"], row["slot"], row["curve_index"], row["doc_id"]) for row in rows
    ]
    assert sorted(assignments) == reference_shards(list(given.docs.values()), 8)
    sizes = [row["size"] for row in rows]
    for shard in range(8):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 8) <= max(
            sizes
        )


def test_mixture_meets_source_targets(given):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = given.run(queries.mixture_ledger, schema).values()
    targets = {row["source"]: row["target"] for row in rows}
    total_words = sum(len(raw.split()) for raw in given.raw.values())
    assert sum(targets.values()) == pytest.approx(1.5 * total_words)
    for source, target in targets.items():
        source_rows = [
            row for row in rows if given.docs[row["doc_id"]]["source"] == source
        ]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_repetition_rules_keep_documents_labelled_good(given):
    count_columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    schema = "".join(f"{name} bigint, " for name in ["doc_id", *count_columns])
    rows = given.run(
        queries.repetition_verdicts, schema + "base_failed boolean, kept boolean"
    )
    labels = given.table("labels")
    high_quality_rows = [
        rows[label["doc_id"]] for label in labels if label["quality"] == 1
    ]
    assert (
        np.mean([row["kept"] for row in high_quality_rows if not row["base_failed"]])
        >= 0.98
    )


def test_license_phrase_positions(given):
    schema = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint"
    phrases = [
        p.split()
        for p in (b"mit license", b"apache license", b"general public license")
    ]
    for doc_id, row in given.run(queries.license_labels, schema).items():
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", given.raw[doc_id].lower()
        )
        positions = [
            i
            for p in phrases
            for i, ngram in enumerate(grams(words, len(p)))
            if ngram == p
        ]
        expected = [
            len(words),
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
        ]
        assert list(row.values())[1:5] == expected


def test_language_model_scores(given):
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint"
    schema += ", train_tokens bigint, base_score double, score double"
    tokens = {doc_id: [*raw.lower().split(), None] for doc_id, raw in given.raw.items()}
    train_ids = {doc_id for doc_id in given.raw if zlib.crc32(b"%d" % doc_id) % 5 != 1}
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, row in given.run(queries.language_model_scores, schema).items():
        base_score = sum(
            log10((counts[token] + 0.5) / smoothed_total) for token in tokens[doc_id]
        )
        assert row["base_score"] == pytest.approx(base_score) and row["score"] < 0
        assert row["held_out"] == (doc_id not in train_ids)


def test_token_counts(given):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    for doc_id, row in given.run(queries.token_counts, schema).items():
        assert row["n_tokens"] == len(tokenizer.encode(given.raw[doc_id].decode()))


def test_benchmark_leaks(given):
    items = [(item["item_id"], item["text"]) for item in given.table("benchmark")]
    expected = brute_force_matches([row["text"] for row in given.docs.values()], items)
    rows = given.run(queries.benchmark_leaks)
    for doc_id, leaks in zip(given.docs, expected):
        assert rows[doc_id]["contaminated"] == bool(leaks)
        assert rows[doc_id]["items"] == ",".join(
            str(item_id) for item_id, _ in sorted(leaks)
        )


def test_near_duplicate_groups(given):
    def compute_simhash(raw):
        words = raw.lower().split()
        shingles = grams(words, min(3, len(words))) if words else []
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
        )
        return sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )

    fingerprints = np.array(
        [compute_simhash(raw) for raw in given.raw.values()], np.uint64
    )
    src, dst = np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3)
    component_ids = np.array(list(given.raw))
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    rows = given.run(queries.near_copy_groups, schema)
    for doc_id, fingerprint, component_id in zip(
        given.raw, fingerprints, component_ids
    ):
        assert list(rows[doc_id].values()) == [
            doc_id,
            f"{fingerprint:016x}",
            component_id,
        ]
