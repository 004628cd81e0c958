import hashlib
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lidwise.llm import queries
from lidwise.scratch import materialize
from tests.llm.corpora import (
    SCHEMA,
    make_corpus_df,
    make_document,
    make_edge_case_rows,
    generate_text,
)

LICENSE_NOTICE = "Under the MIT License. All rights reserved."
BENCHMARK_ITEM = generate_text(777, 30)
EXPECTED = {
    queries.repeated_strings: {
        "n_bytes": (43, 0),
        "n_removed": (0, 0),
        "n_spans": (0, 0),
        "kept_sha256": tuple(
            hashlib.sha256(raw).hexdigest() for raw in (LICENSE_NOTICE.encode(), b"")
        ),
    },
    queries.shard_assignments: {
        "size": (44, 1),
        "text_crc32": (zlib.crc32(LICENSE_NOTICE.encode()), 0),
    },
    queries.mixture_ledger: {
        "size": (7, 0),
        "source_size": (7, 0),
        "target": (10.5, 0.0),
        "taken": (7, 0),
    },
    queries.repetition_verdicts: {
        "n_words": (7, 0),
        "word_chars": (37, 0),
        "kept": (False, False),
    },
    queries.license_labels: {
        "n_words": (7, 0),
        "n_base": (1, 0),
        "first_word": (2, None),
        "last_word": (2, None),
        "base_labels": ("mit", ""),
        "labels": ("all-rights-reserved,mit", ""),
        "score": (1.0, 0.0),
    },
    queries.language_model_scores: {
        "held_out": (False, True),
        "n_tokens": (8, 1),
        "n_known": (8, 1),
        "train_tokens": (8, 8),
    },
    queries.token_counts: {
        "n_bytes": (43, 0),
        "n_tokens": (9, 0),
        "over_limit": (False, False),
    },
    queries.benchmark_leaks: {"contaminated": (True, False), "items": ("2", "")},
    queries.near_copy_groups: {"component_id": (1, 3)},
}


def write_tables(data_dir, rows):
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    benchmark = pa.table({"item_id": [1, 2], "text": [BENCHMARK_ITEM, LICENSE_NOTICE]})
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_queries_handle_short_and_null_text(spark, tmp_path, query):
    rows = [
        make_document(1, LICENSE_NOTICE),
        make_document(3, None, lang=None, source=None, n_chars=None),
    ]
    actual = (
        query(spark, write_tables(tmp_path, rows))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert {name: tuple(actual[name]) for name in EXPECTED[query]} == EXPECTED[query]


@pytest.mark.parametrize("query", [*EXPECTED, corpus_pipeline.run])
def test_empty_corpus_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, [])).collect() == []


def test_empty_corpus_has_no_secrets(spark):
    schema = "value string, before string, after string, path string, is_secret boolean"
    report_df = queries.secret_report(
        make_corpus_df(spark, []), spark.createDataFrame([], schema)
    )
    assert report_df.collect() == []


def make_rows_with_known_issues():
    clean_rows = [
        make_document(n, generate_text(n, 120), source=f"s{n % 4}") for n in range(60)
    ]
    return clean_rows + [
        make_document(100, "buy now " * 80),
        make_document(101, "too short"),
        make_document(102, generate_text(5, 120).replace("k", "K").replace(" ", "\n")),
        make_document(103, f"{generate_text(103, 200)} {BENCHMARK_ITEM}"),
    ]


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    rows = make_rows_with_known_issues() + make_edge_case_rows()
    data_dir, docs_df, ids_by_stage = (
        write_tables(tmp_path, rows),
        make_corpus_df(spark, rows),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
        added_columns = ["curve_index", "shard", "slot"] if name == "sharding" else []
        assert docs_df.columns == SCHEMA.names + added_columns
    clean_ids = Counter([*range(60), 9005, 9006, 9007, 9007, None, None])
    assert ids_by_stage["quality_rules"] == clean_ids + Counter([102, 103, 9006])
    assert ids_by_stage["near_dedup"] == clean_ids + Counter([103])
    assert ids_by_stage["decontamination"] == clean_ids
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] <= clean_ids + clean_ids
    assert 2 in ids_by_stage["mixing"].values()
    assert Counter(corpus_pipeline.run(spark, data_dir).collect()) == Counter(
        docs_df.collect()
    )


@pytest.mark.parametrize(
    "stage, rows_out",
    [
        ("quality_rules", 7),
        ("near_dedup", 8),
        ("decontamination", 12),
        ("sharding", 12),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, rows_out):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    assert (
        run_stage(
            spark,
            make_corpus_df(spark, make_edge_case_rows()),
            write_tables(tmp_path, []),
        ).count()
        == rows_out
    )


def test_sharding_preserves_source_mix_and_separates_duplicates(spark):
    rows = [
        make_document(n, generate_text(n, 20 + n % 50), source=f"s{n % 7}")
        for n in range(1000)
    ]
    sharded_df = corpus_pipeline.sharding(
        spark, make_corpus_df(spark, rows * 2), ""
    ).sort("shard", "slot")
    actual = sharded_df.select("shard", "source", "doc_id").collect()
    assert (
        len(actual) == 2000 and len({row[:2] for row in actual}) == 7 * queries.SHARDS
    )
    assert sum(prev_row == row for prev_row, row in pairwise(actual)) < 30


def test_mixing_stage_handles_edge_case_rows_in_isolation(spark):
    mixed_df = corpus_pipeline.mixing(
        spark, make_corpus_df(spark, make_edge_case_rows()), ""
    )
    input_counts = Counter(tuple(row.values()) for row in make_edge_case_rows())
    assert (
        Counter()
        < Counter(map(tuple, mixed_df.collect()))
        <= input_counts + input_counts
    )
