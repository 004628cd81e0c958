"""Test top-k search against a brute-force reference that scores every pair."""

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lidwise.llm import queries
from lidwise.llm.pivot_search import (
    PivotIndex,
    build_pivot_index,
    load_pivot_index,
    quantise,
)
from lidwise.scratch import scratch_scope
from lidwise.settings import MAX_GROUP_ROWS
from tests.support import settings

COLLIDING_COLUMNS = (
    "query row section pivot distance cursor floor rank score number a.b".split()
)


def table(spark, rows: list[tuple], element_type=pa.int64()):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, "int64"),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int, skip_own=True
) -> list[tuple]:
    def drop_nulls(input_rows):
        return [row for row in input_rows if None not in row and None not in row[1]]

    results, candidates = [], drop_nulls(rows)
    for query_id, query in drop_nulls(query_rows):
        eligible = (row for row in candidates if not (skip_own and row[0] == query_id))
        top_k = sorted(
            (-sum(map(mul, query, vector)), vec_id) for vec_id, vector in eligible
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def search(spark, rows, query_rows, k, skip_own=True, **options) -> list[tuple]:
    index = build_pivot_index(table(spark, rows), **options)
    return sorted(
        map(tuple, index.search(table(spark, query_rows), k, skip_own).collect())
    )


def test_multi_round_search_handles_ties_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-3, 4, (600, 5)) * rng.integers(1, 4, (600, 1))).tolist()
    rows = list(zip(rng.permutation(900).tolist(), vectors + [[9, 0, -9, 9, 0]] * 300))
    edge_cases = [
        (901, None),
        (902, [1, None]),
        (903, []),
        (904, [7]),
        (None, [99] * 5),
        (905, [0] * 5),
    ]
    rows += edge_cases + [(906, [9, 9, 9, 9, 9, 1])] * 2
    query_rows = rows[::12] + rows[-8:] + [(-1, [1, 2, 3, 4, 5, 6, 7])]
    assert search(spark, rows, query_rows, 4, section_bytes=2_000) == brute_force_top_k(
        rows, query_rows, 4
    )


def test_bounds_prune_most_sections_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(12, 16))
    centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(12, size=6_000)] + rng.normal(0, 10, (6_000, 16))
    rows = list(enumerate(vectors.astype(int).tolist()))
    probe_counts = []

    def spy_visit(index, routed_df, *args, original=PivotIndex._visit):
        probe_counts.append(routed_df.selectExpr("sum(size(sections))").first()[0])
        return original(index, routed_df, *args)

    monkeypatch.setattr(PivotIndex, "_visit", spy_visit)
    actual = search(spark, rows, rows[::200], 5, section_bytes=100 * 16 * 8)
    assert actual == brute_force_top_k(rows, rows[::200], 5)
    assert probe_counts[0] == 30 and sum(probe_counts) < 0.3 * 30 * 60


def make_vectors_with_duplicates() -> list[tuple]:
    """Generate rows where the largest-norm vector is duplicated, so it ties for its own top match."""
    rng = np.random.default_rng(3)
    vectors = (
        rng.integers(-999, 1_000, (4_000, 8)).tolist() + [[3_000, -3_000] * 4] * 2_000
    )
    return list(zip(rng.permutation(6_000).tolist(), vectors))


def test_query_for_duplicated_vector_probes_only_one_section(spark, monkeypatch):
    def spy_deal(index, routed_df, original=PivotIndex._deal):
        probe_counts.append(routed_df.selectExpr("sum(size(sections))").first()[0])
        return original(index, routed_df)

    rows = make_vectors_with_duplicates()
    probe_counts = []
    monkeypatch.setattr(PivotIndex, "_deal", spy_deal)
    actual = search(spark, rows, rows[-20:], 5, section_bytes=100 * 8 * 8)
    assert actual == brute_force_top_k(rows, rows[-20:], 5)
    assert sum(probe_counts) == 20


def test_hot_section_queries_are_split_across_tasks(spark, monkeypatch):
    def spy_deal(index, routed_df, original=PivotIndex._deal):
        partitioned_df = original(index, routed_df)
        by_task = partitioned_df.select(
            "query", F.spark_partition_id().alias("task")
        ).groupBy("task")
        max_task_loads.append(
            max(load for _, load in by_task.agg(F.count("query")).collect())
        )
        return partitioned_df

    rows = make_vectors_with_duplicates()
    max_task_loads = []
    query_rows = rows[:10] + rows[-200:]
    monkeypatch.setattr(PivotIndex, "_deal", spy_deal)
    with settings(spark, {MAX_GROUP_ROWS.key: 3}):
        assert search(spark, rows, query_rows, 5) == brute_force_top_k(
            rows, query_rows, 5
        )
    assert max_task_loads[0] < 50


@pytest.mark.parametrize("size", [0, 700])
def test_saved_index_loads_after_scratch_cleanup(spark, tmp_path, size):
    rows = make_vectors_with_duplicates()[::-8][:size]
    path = str(tmp_path / "index [1]")
    with scratch_scope():
        build_pivot_index(table(spark, rows)).save(path)
    index = load_pivot_index(spark, path)
    query_rows = [*rows[::70], (-1, [1, 2])]
    assert index.size == size
    actual = index.search(table(spark, query_rows), 3).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(rows, query_rows, 3)
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(path)


def test_large_k_returns_all_candidates_with_exact_scores_beyond_double_precision(
    spark,
):
    rows = [(1, [2**30, 1]), (2, [2**30, 3]), (3, [2**30, 2]), (4, [-(2**30), 0])]
    assert search(spark, rows, rows, 9, skip_own=False) == brute_force_top_k(
        rows, rows, 9, False
    )


def test_returns_no_matches_without_candidates_or_queries(spark):
    single_row = [(1, [1, 2])]
    for rows, query_rows in [
        ([], single_row),
        (single_row, []),
        (single_row, single_row),
    ]:
        assert search(spark, rows, query_rows, 3) == []


def test_floats_must_be_quantised(spark):
    float_df = table(
        spark, [(1, [0.5, -0.001, math.nan, -math.inf, None])], pa.float32()
    )
    assert float_df.select(quantise("embedding")).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="array of integers"):
        build_pivot_index(float_df)


def test_find_top_matches_agrees_with_brute_force_on_sample_embeddings(
    spark, data_root
):
    embeddings = pq.read_table(data_root / "sf0.1/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    matches_df = queries.find_top_matches(spark, str(data_root / "sf0.1"))
    assert [dtype for _, dtype in matches_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    assert sorted(map(tuple, matches_df.collect())) == brute_force_top_k(
        rows, query_rows, 5
    )
