"""Tests that stored tables split into more buckets as they grow, so cost scales with batch size."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lidwise.functions.clock import DAY
from lidwise.operators.closures import Closures
from lidwise.plans.extraction.incremental import SUMMARY, refresh_summary
from lidwise.plans.extraction.lookup import Lookup
from lidwise.plans.extraction.sessions import compute_session_statistics
from lidwise.plans.ingest import corrections, loading
from lidwise.settings import BUCKET_BYTES, READING_BUCKET_BYTES
from lidwise.sinks.store import BY_CHAMBER_BUCKET, Partitioning, Store, Table
from lidwise.streaming.ingest import DISTINCT_READINGS
from tests.support import (
    assert_tables_equal,
    time_at,
    make_readings_per_second,
    make_df,
    make_reading,
    collect_records,
    settings,
)

VALUES_TABLE = Table(
    "values", {"chamber_id": "bigint", "value": "bigint"}, BY_CHAMBER_BUCKET
)
BUCKET_SIZE_LIMIT = 16 << 10


@pytest.fixture(autouse=True)
def small_buckets(spark):
    with settings(spark, {BUCKET_BYTES.key: BUCKET_SIZE_LIMIT}):
        yield


def values(spark, num_rows: int, chamber_expr: str):
    return spark.range(num_rows).selectExpr(
        f"{chamber_expr} AS chamber_id", "xxhash64(id) AS value"
    )


def read_chamber_ids(store: Store, path: str) -> list[int]:
    """Return the chamber ID of each row in one of the store's data directories."""
    data_dir = Path(store.folder.uri.removeprefix("file:"), path)
    return pq.read_table(data_dir, columns=["chamber_id"])["chamber_id"].to_pylist()


def test_buckets_respect_size_limit_and_isolate_hot_key(spark, store):
    df = values(spark, 18_000, "IF(id % 3 = 0, -1, nullif(id % 500, 7))")
    with store.update() as update:
        update.append(VALUES_TABLE, df)
    assert_tables_equal(store.read(VALUES_TABLE), df)
    chambers_by_path = {
        path: set(read_chamber_ids(store, path)) for path in store.live_paths()
    }
    assert sum(map(len, chambers_by_path.values())) == 501
    [hot_path] = [
        path
        for path in chambers_by_path
        if (store.folder / path).size() > BUCKET_SIZE_LIMIT
    ]
    assert chambers_by_path[hot_path] == {-1}

    keys = store.keys(VALUES_TABLE)
    affected_keys = store.touched(VALUES_TABLE, values(spark, 1, "-1"))
    with store.update() as update:
        update.replace(
            VALUES_TABLE, store.read(VALUES_TABLE, affected_keys), affected_keys
        )
    assert store.keys(VALUES_TABLE) == keys and set(chambers_by_path) - set(
        store.live_paths()
    ) == {hot_path}


def test_chamber_row_counts_stay_correct_as_buckets_split_and_empty(spark, store):
    rng, expected = random.Random(3), {}
    for batch_id, rows_per_chamber in enumerate([900, 2500, 0, 1500, 0, 300]):
        chambers = rng.sample(range(12), 7)
        affected_keys = store.touched(
            VALUES_TABLE, values(spark, 7, f"array{tuple(chambers)}[int(id)]")
        )
        existing_df = store.read(VALUES_TABLE, affected_keys)
        new_df = values(
            spark, 7 * rows_per_chamber, f"array{tuple(chambers)}[int(id % 7)]"
        )
        with store.update() as update:
            unchanged_df = existing_df.filter(~F.col("chamber_id").isin(chambers))
            update.replace(
                VALUES_TABLE,
                unchanged_df if batch_id % 2 else unchanged_df.union(new_df),
                affected_keys,
            )
            if batch_id % 2:
                update.append(VALUES_TABLE, new_df)
        expected |= dict.fromkeys(chambers, rows_per_chamber)
        store = Store(spark, store.folder.uri)
        counts = dict(store.read(VALUES_TABLE).groupBy("chamber_id").count().collect())
        assert counts == {
            chamber: count for chamber, count in expected.items() if count
        }


def test_compaction_merges_small_buckets(spark, store):
    with settings(spark, {BUCKET_BYTES.key: 1}), store.update() as update:
        update.append(VALUES_TABLE, values(spark, 5, "id"))
    assert len(store.keys(VALUES_TABLE)) == 5
    store.compact(store.tables()[VALUES_TABLE.name])
    assert store.keys(VALUES_TABLE) == ["1"] and store.read(VALUES_TABLE).count() == 5


def test_write_amplification_stays_bounded_with_ten_times_the_chambers(spark, tmp_path):
    single_chamber_df = make_df(spark, make_readings_per_second([1, 1, 0] * 20))
    batch = make_df(spark, [make_reading(58.5, 1, chamber) for chamber in (3, 30)])
    rewritten_counts = []
    for num_chambers in (100, 1000):
        store = Store(spark, str(tmp_path / str(num_chambers)))
        readings = single_chamber_df.withColumn(
            "chamber_id", F.expr(f"explode(sequence(1L, {num_chambers}))")
        ).withColumn("ch4", F.hash("chamber_id", "reading_time") / 7)
        refresh_summary(store, readings, 0)
        paths_before = set(store.live_paths())
        refresh_summary(store, batch, 1)
        replaced_paths = paths_before - set(store.live_paths())
        rewritten_counts.append(
            sum(len(read_chamber_ids(store, path)) for path in replaced_paths)
        )
    assert_tables_equal(
        store.read(SUMMARY), compute_session_statistics(Closures(readings.union(batch)))
    )
    print(f"Sessions rewritten among 2,000 and among 20,000: {rewritten_counts}")
    assert 0 < rewritten_counts[1] <= 2 * rewritten_counts[0] < 4000


def test_refresh_does_not_rescan_history_of_idle_chamber(spark, store, monkeypatch):
    idle_readings = [
        make_reading(day * DAY + 60, 0, chamber)
        for day in range(10)
        for chamber in (1, 2)
    ]
    refresh_summary(
        store, make_df(spark, make_readings_per_second([1, 1, 0]) + idle_readings), 0
    )
    partitions_read = {}

    def read_spy(table, keys):
        partitions_read[table.name] = sorted(keys)
        return Store.read(store, table, keys)

    monkeypatch.setattr(store, "read", read_spy)
    refresh_summary(
        store, make_df(spark, [make_reading(10.5 * DAY, 1, n) for n in (1, 2)]), 1
    )
    assert partitions_read["summary_readings"] == [
        "2024-06-09_1",
        "2024-06-10_1",
        "2024-06-11_1",
    ]


def test_incremental_summary_matches_full_recompute_across_day_boundaries(spark, store):
    rng, batches = random.Random(5), [[], [], []]
    for chamber in range(1500):
        for _ in range(rng.randint(2, 14)):
            day = rng.randrange(6)
            second = rng.choice([-6, -5, -1, 0, 0, 1, 5, 6, 4000])
            batch = day // 2 if rng.random() < 0.8 else rng.randrange(3)
            status = rng.choice([0, 0, None, 1, 1, 2])
            batches[batch].append(
                make_reading(day * DAY + second, status, chamber, ch4=rng.random())
            )
    for batch_id, batch in enumerate(batches):
        refresh_summary(store, make_df(spark, batch), batch_id)
    assert_tables_equal(
        store.read(SUMMARY),
        compute_session_statistics(Closures(make_df(spark, sum(batches, [])))),
    )


def test_merge_fixes_rewrites_only_affected_bucket(spark, store):
    fix = make_reading(0, 1, 2, ch4=50, fix_id=1, issued_at=time_at(9), is_delete=False)
    with settings(spark, {READING_BUCKET_BYTES.key: 1}):
        loading.initialize_readings(
            store, make_df(spark, [make_reading(0, 1, n) for n in (None, 1, 2, 3)])
        )
        paths_before = set(store.live_paths())
        corrections.merge_fixes(store, make_df(spark, [fix], "reading_fixes"))
    assert [
        read_chamber_ids(store, path) for path in paths_before - set(store.live_paths())
    ] == [[2]]
    assert sorted(
        row["ch4"] for row in collect_records(store.read(loading.READINGS))
    ) == [1, 1, 1, 50]


def track_read_row_counts(store: Store, table: Table, monkeypatch) -> list[int]:
    """Patch ``store.read`` and return a list recording the row count of each read of ``table``."""

    def read_spy(requested_table, keys=None):
        df = Store.read(store, requested_table, keys)
        if requested_table == table:
            row_counts.append(df.count())
        return df

    row_counts = []
    monkeypatch.setattr(store, "read", read_spy)
    return row_counts


def test_merge_fixes_prunes_fix_history_by_month_and_bucket(spark, store, monkeypatch):
    def make_fix(fix_id: int, day: int, chamber: int) -> dict:
        metadata = {"fix_id": fix_id, "issued_at": time_at(fix_id), "is_delete": False}
        return make_reading(day * DAY, 1, chamber, ch4=fix_id, **metadata)

    existing_fixes = [make_fix(10 + n, 40 * (n // 4), n % 4) for n in range(8)]
    with settings(spark, {BUCKET_BYTES.key: 1}):
        corrections.merge_fixes(store, make_df(spark, existing_fixes, "reading_fixes"))
    row_counts = track_read_row_counts(store, corrections.MERGED_FIXES, monkeypatch)
    corrections.merge_fixes(
        store, make_df(spark, [existing_fixes[2], make_fix(1, 0, 2)], "reading_fixes")
    )
    assert row_counts == [1]
    assert sorted(
        row["ch4"] for row in collect_records(store.read(loading.READINGS))
    ) == [*range(10, 18)]
    assert store.read(corrections.MERGED_FIXES).count() == 9


def test_load_prunes_quarantine_by_input_file(spark, store, monkeypatch):
    def make_malformed_lines(file_ids, line_numbers):
        # Synthetic lines that no real logger would write.
        rows = [
            {"file_id": f, "line_no": n, "line_text": "noise"}
            for f in file_ids
            for n in line_numbers
        ]
        return make_df(spark, rows, "logger_lines")

    with monkeypatch.context() as patch:
        patch.setattr(
            loading, "QUARANTINE", replace(loading.QUARANTINE, partitioning=None)
        )
        patch.setattr(
            loading,
            "_newly_rejected",
            lambda _, lines: loading.get_rejected_lines(lines),
        )
        loading.load_lines(store, make_malformed_lines(range(5), [1, 2]))
    with settings(spark, {BUCKET_BYTES.key: 1}):
        loading.load_lines(store, make_malformed_lines(range(6), [1, 2, 3]))
    row_counts = track_read_row_counts(store, loading.QUARANTINE, monkeypatch)
    loading.load_lines(store, make_malformed_lines([4], [3, 4]))
    assert row_counts == [3]
    assert store.read(loading.QUARANTINE).count() == 19


def test_changed_partitioning_is_migrated_on_next_update(spark, store):
    old_partitioning = Partitioning("bucket", "pmod(chamber_id, 8)")
    append_table = replace(VALUES_TABLE, name="appended")
    initial_df = values(spark, 40, "id")
    new_df = values(spark, 1, "1L")
    with store.update() as update:
        for table in (VALUES_TABLE, append_table):
            update.append(replace(table, partitioning=old_partitioning), initial_df)
    with pytest.raises(ValueError, match="other partitions"), store.update() as update:
        update.replace(VALUES_TABLE, new_df, ["1"])

    affected_keys = store.touched(VALUES_TABLE, new_df)
    with store.update() as update:
        update.replace(
            VALUES_TABLE,
            store.read(VALUES_TABLE, affected_keys).union(new_df),
            affected_keys,
        )
        update.append(append_table, new_df)
    for table in (VALUES_TABLE, append_table):
        assert store.keys(table) == ["1"]
        assert_tables_equal(store.read(table), initial_df.union(new_df))


def test_lookup_reads_only_buckets_of_requested_chamber(spark, store, monkeypatch):
    rows = [
        make_reading(day * DAY, 1, chamber) for day in range(3) for chamber in range(4)
    ]
    with settings(spark, {READING_BUCKET_BYTES.key: 1}), store.update() as update:
        update.append(DISTINCT_READINGS, make_df(spark, rows))
    lookup = Lookup(2, time_at(DAY), time_at(9 * DAY))
    actual = collect_records(lookup.in_store(store, DISTINCT_READINGS))
    assert [row["reading_time"] for row in actual] == [time_at(DAY), time_at(2 * DAY)]
    monkeypatch.setattr(Lookup, "in_table", lambda _, df: df)
    assert lookup.in_store(store, DISTINCT_READINGS).count() == 2
