import random
from collections import Counter
from itertools import accumulate, pairwise, product

import pytest
import xxhash
from pyspark.sql import functions as F

from lidwise.llm.sharding import (
    hilbert_index,
    select_ranges,
    compute_shard_bounds,
    shard_by_curve,
    write_shards,
)
from lidwise.scratch import materialize
from tests.llm.corpora import (
    make_corpus_df,
    make_document,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_and_check_rows,
)

DIMENSIONS = ["source", "lang", "n_chars"]


def make_varied_rows():
    rng = random.Random(0)
    random_rows = [
        make_document(
            n,
            generate_text(n, rng.randint(1, 900)),
            lang=rng.choice("abc"),
            source=f"s{n % 7}",
        )
        for n in range(400)
    ]
    return (
        random_rows
        + [make_document(1000 + n, "the same text") for n in range(200)]
        + make_edge_case_rows()
    )


def in_order(rows):
    rows.sort(key=lambda row: (row["shard"], row["slot"]))
    shard_sizes = Counter(row["shard"] for row in rows)
    assert [row["slot"] for row in rows] == [
        n for size in shard_sizes.values() for n in range(size)
    ]
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(rows))
    return rows


def reference_hilbert_index(cell: list[int], bits: int) -> int:
    """Compute the Hilbert index bit by bit using Skilling's original in-place coordinate transform."""
    coords = list(cell)
    for bit in (1 << level for level in range(bits - 1, 0, -1)):
        for axis in range(len(coords)):
            mask = (
                bit - 1
                if coords[axis] & bit
                else (coords[0] ^ coords[axis]) & (bit - 1)
            )
            coords[axis] ^= 0 if coords[axis] & bit else mask
            coords[0] ^= mask
    interleaved_bits = (
        value >> level & 1 for level in reversed(range(bits)) for value in coords
    )
    return int("".join(str(total % 2) for total in accumulate(interleaved_bits)), 2)


def reference_shards(rows: list[dict], num_shards: int) -> list[tuple]:
    """Compute each row's ``(shard, slot, curve_index, doc_id)`` using a global sort."""

    def compute_quantile_bins(column: str) -> dict:
        counts = Counter(row[column] for row in rows)
        values = sorted(counts, key=lambda value: (value is not None, value))
        cumulative_counts = zip(values, accumulate(map(counts.get, values)))
        return {
            v: int((end - counts[v] / 2) / len(rows) * 256)
            for v, end in cumulative_counts
        } | {None: 0}

    def build_sort_key(row: dict) -> tuple:
        text_bytes = (row["text"] or "").encode()
        doc_id = row["doc_id"]
        seed = (
            42
            if doc_id is None
            else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        )
        index = reference_hilbert_index(
            [bins[row[column]] for column, bins in bins_by_column.items()], 8
        )
        return (
            index,
            xxhash.xxh64_intdigest(text_bytes, seed),
            len(text_bytes) + 1,
            doc_id,
        )

    bins_by_column = {column: compute_quantile_bins(column) for column in DIMENSIONS}
    sort_keys = sorted(map(build_sort_key, rows))
    assignments = []
    next_slot = Counter()
    end_offsets = list(accumulate(size for _, _, size, _ in sort_keys))
    for (index, _, size, doc_id), end in zip(sort_keys, end_offsets):
        shard = int((end - size / 2) * num_shards / end_offsets[-1])
        assignments.append((shard, next_slot[shard], index, doc_id))
        next_slot[shard] += 1
    return assignments


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    grid_df = spark.createDataFrame(list(product(range(1 << bits), repeat=axes)))
    index_col = hilbert_index([F.col(name) for name in grid_df.columns], bits)
    path = sorted(grid_df.select(index_col, *grid_df.columns).collect())
    assert [row[0] for row in path] == list(range(1 << axes * bits))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(path)
    )


def test_shards_are_contiguous_curve_ranges_balanced_by_bytes(spark):
    rows = make_varied_rows()
    sharded_df = shard_by_curve(make_corpus_df(spark, rows), DIMENSIONS, 4)
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Arrow", "SinglePartition")
    )
    actual = in_order(collect_and_check_rows(sharded_df, rows))
    shard_bytes = Counter()
    assignments = [
        (row["shard"], row["slot"], row["curve_index"], row["doc_id"]) for row in actual
    ]
    assert assignments == reference_shards(rows, 4)
    for row in actual:
        shard_bytes[row["shard"]] += len((row["text"] or "").encode()) + 1
    max_doc_bytes = max(len((row["text"] or "").encode()) for row in rows)
    assert all(
        abs(shard_bytes[shard] - shard_bytes.total() / 4) <= max_doc_bytes
        for shard in range(4)
    )


def test_sharding_by_row_count_is_balanced_and_deterministic(spark):
    rows = make_varied_rows()
    first_run, second_run = (
        in_order(
            collect_and_check_rows(
                shard_by_curve(
                    make_corpus_df(spark, input_rows), DIMENSIONS, 8, F.lit(1)
                ),
                rows,
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first_run == second_run
    assert set(Counter(row["shard"] for row in first_run).values()) == {76, 77}


def test_shard_bounds_allow_data_skipping_on_either_dimension(spark, tmp_path):
    day_expr = "date_add('2024-01-01', int(id % 64)) AS day"
    docs_df = spark.range(4096).selectExpr(
        "id AS doc_id", "'x' AS text", day_expr, "id div 64 AS y"
    )
    write_shards(shard_by_curve(docs_df, ["day", "y"], 16), str(tmp_path / "shards"))
    bounds = compute_shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["day", "y"]
    ).collect()
    assert [row.documents for row in bounds] == [256] * 16
    assert all(
        (row.day.max - row.day.min).days == row.y.max - row.y.min == 15
        for row in bounds
    )


def test_select_ranges_returns_all_matches_and_prunes_other_shards(spark, tmp_path):
    columns = [
        "id AS doc_id",
        "'x' AS text",
        "nullif(id % 32, 0) AS x",
        "id div 32 AS y",
    ]
    docs_df = spark.range(1024).selectExpr(*columns)
    output_dir = tmp_path / "shards"
    write_shards(shard_by_curve(docs_df, ["x", "y"], 16), str(output_dir))
    stored_df = spark.read.parquet(str(output_dir))
    bounds_df = materialize(compute_shard_bounds(stored_df, ["x", "y"]))

    def select_doc_ids(**ranges):
        return sorted(
            row.doc_id for row in select_ranges(stored_df, bounds_df, ranges).collect()
        )

    assert select_doc_ids() == list(range(1024))
    assert select_doc_ids(y=(30, None)) == list(range(960, 1024))
    # Corrupt every shard except the first, so reads fail unless those shards are pruned.
    for file in set(output_dir.glob("*/*.parquet")) - set(output_dir.glob("shard=0/*")):
        file.write_bytes(b"damaged")
    assert select_doc_ids(x=(None, 2), y=(1, 2)) == [33, 34, 65, 66]
    assert select_doc_ids(x=(40, 50)) == []
