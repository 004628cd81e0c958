"""Tests that updates to stored tables are atomic, idempotent and rewrite only the affected data."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from lidwise.functions.clock import DAY
from lidwise.operators.closures import Closures
from lidwise.plans.extraction.incremental import SUMMARY, refresh_summary
from lidwise.plans.extraction.sessions import compute_session_statistics
from lidwise.plans.ingest import corrections, loading
from lidwise.scratch import materialize, get_shared_folder
from lidwise.settings import BUCKET_BYTES
from lidwise.sinks.store import Store, Table
from lidwise.sources.tables import Trial
from tests.support import (
    assert_tables_equal,
    time_at,
    make_readings_per_second,
    make_df,
    make_reading,
    collect_records,
    settings,
    run_sql_file,
)

NUMBERS_TABLE = Table("numbers", {"id": "bigint"})
OTHERS_TABLE = Table("others", {"id": "bigint"})


def test_failed_update_leaves_all_tables_unchanged(spark, store):
    with store.update() as update:
        update.append(NUMBERS_TABLE, spark.range(3))
    with pytest.raises(ZeroDivisionError), store.update() as update:
        update.replace(NUMBERS_TABLE, spark.range(10))
        update.append(OTHERS_TABLE, spark.range(10))
        assert store.read(NUMBERS_TABLE).count() == 3
        raise ZeroDivisionError
    reopened_store = Store(spark, store.folder.uri)
    assert (
        reopened_store.read(NUMBERS_TABLE).count(),
        reopened_store.read(OTHERS_TABLE).count(),
    ) == (3, 0)


def test_compaction_preserves_rows_and_reader_snapshot(spark, store):
    for count in (1, 2, 3):
        with store.update() as update:
            update.append(NUMBERS_TABLE, spark.range(count))
    snapshot_df = store.read(NUMBERS_TABLE)
    store.compact(NUMBERS_TABLE)
    assert len(store.live_paths()) == 1
    assert_tables_equal(Store(spark, store.folder.uri).read(NUMBERS_TABLE), snapshot_df)


def test_skips_empty_appends_and_compacts_small_appends(spark, store):
    with store.update() as update:
        update.append(NUMBERS_TABLE, spark.range(100, 100_000))
        update.append(NUMBERS_TABLE, spark.range(0))
    [large_append_path] = store.live_paths()
    for number in range(18):
        with store.update() as update:
            update.append(
                NUMBERS_TABLE, spark.range(number, number + 1, numPartitions=1)
            )
        assert large_append_path in store.live_paths() and len(store.live_paths()) <= 8
    assert_tables_equal(store.read(NUMBERS_TABLE).filter("id < 100"), spark.range(18))


def test_single_chamber_batch_rewrites_only_its_bucket(spark, store):
    rows = [
        row
        for chamber in range(1, 7)
        for row in make_readings_per_second([1, 1, 0], chamber)
    ]
    with settings(spark, {BUCKET_BYTES.key: 1}):
        refresh_summary(store, make_df(spark, rows), 0)
        paths_before = set(store.live_paths())
        refresh_summary(store, make_df(spark, [make_reading(1.5, 1, 3)]), 1)
    [replaced_path] = paths_before - set(store.live_paths())
    replaced_df = spark.read.parquet((store.folder / replaced_path).uri)
    assert [row["chamber_id"] for row in collect_records(replaced_df)] == [3]


def test_batch_cleans_up_scratch_tables(spark, store):
    def process_batch(_, update, batch_df):
        update.append(NUMBERS_TABLE, materialize(batch_df))

    scratch_names_before = get_shared_folder(spark).names()
    store.apply_batch("numbers", 0, process_batch, spark.range(3))
    assert (
        store.read(NUMBERS_TABLE).count() == 3
        and get_shared_folder(spark).names() == scratch_names_before
    )


def test_rejects_conflicting_concurrent_commit(spark, store):
    with pytest.raises(FileExistsError), store.update():
        with Store(spark, store.folder.uri).update():
            pass


def test_load_lines_is_idempotent(spark, store, awkward_trial):
    lines = Trial(spark, awkward_trial).table("logger_lines")
    loading.load_lines(store, lines.filter("line_no < 80"))
    loading.load_lines(store, lines)
    assert_tables_equal(
        store.read(loading.LOGGER_READINGS),
        run_sql_file("logger_readings", awkward_trial),
    )
    quarantined_df = store.read(loading.QUARANTINE).select(
        "file_id", "line_no", "line_text", "reason"
    )
    assert sorted(quarantined_df.collect()) == sorted(
        (row["file_id"], row["line_no"], row["line_text"], row["outcome"])
        for row in collect_records(run_sql_file("checked_lines", awkward_trial))
        if row["outcome"].startswith("bad")
    )


def test_append_lines_is_idempotent_and_keeps_first_duplicate(spark, store):
    texts = [
        f"2024-06-01 00:00:0{second},1,1,1,{n},1,1,1,1,1,1"
        for n, second in enumerate("0550")
    ]
    rows = [
        {"file_id": 9 - n, "line_no": 1, "line_text": text}
        for n, text in enumerate(texts)
    ]
    reports = []
    for _ in range(2):
        loading.initialize_readings(
            store, make_df(spark, [make_reading(0, 1, ch4=-1)] * 2)
        )
        reports += loading.append_lines(
            store, make_df(spark, rows, "logger_lines")
        ).collect()
    assert reports == [(1, 2, 1, 3, 3), (1, 3, 0, 4, 3)]
    assert sorted(
        row["ch4"] for row in collect_records(store.read(loading.READINGS))
    ) == [-1, -1, 2]


def test_archive_is_sorted_and_overwritten_on_rerun(
    spark, tmp_path, store, awkward_trial
):
    readings = Trial(spark, awkward_trial).table("readings")
    loading.archive_readings(
        store, make_df(spark, [make_reading(0, 1), make_reading(None, 1)])
    )
    loading.archive_readings(store, readings)
    archived_df = store.read(loading.ARCHIVE)
    null_key_df = store.read(loading.NULL_KEY_READINGS)
    assert (archived_df.count(), null_key_df.count()) == (readings.count() - 20, 20)

    partition_folders = [
        tmp_path / "store" / path
        for path in store.live_paths()
        if "reading_date=" in path
    ]
    for file in (
        file for folder in partition_folders for file in folder.glob("*.parquet")
    ):
        keys = [
            (row["chamber_id"], row["reading_time"])
            for row in collect_records(pq.read_table(file))
        ]
        assert keys == sorted(keys)
        assert {f"reading_date={time.date()}" for _, time in keys} == {file.parent.name}
    assert (
        len(store.read(loading.ARCHIVE, [date(2024, 4, 4)]).inputFiles())
        == 1
        < len(partition_folders)
    )


def test_merge_rewrites_only_affected_partitions_and_ignores_stale_fixes(spark, store):
    def merge_and_read_ch4(fix_id: int, issued_seconds: int, ch4: float) -> list[float]:
        fix = make_reading(
            0,
            1,
            ch4=ch4,
            fix_id=fix_id,
            issued_at=time_at(issued_seconds),
            is_delete=False,
        )
        corrections.merge_fixes(store, make_df(spark, [fix], "reading_fixes"))
        return sorted(
            row["ch4"] for row in collect_records(store.read(loading.READINGS))
        )

    loading.initialize_readings(
        store,
        make_df(spark, [make_reading(0, 1), make_reading(0, 2), make_reading(DAY, 1)]),
    )
    paths_before = set(store.live_paths())
    assert merge_and_read_ch4(1, issued_seconds=100, ch4=50) == [1, 50]
    paths_after = set(store.live_paths())
    assert [path.partition("=")[2] for path in paths_before & paths_after] == [
        "2024-06-02_1"
    ]
    assert (
        merge_and_read_ch4(1, issued_seconds=100, ch4=50) == [1, 50]
        and set(store.live_paths()) == paths_after
    )
    assert merge_and_read_ch4(2, issued_seconds=99, ch4=60) == [1, 50]


def test_late_readings_split_extend_and_create_sessions(spark, store):
    january_readings = [make_reading(-150 * DAY + second, 1, 2) for second in range(3)]
    batches = [
        [
            *make_readings_per_second([1, 1] + [0] * 20 + [1] * 10 + [0] * 20 + [1, 1]),
            *january_readings,
        ],
        [make_reading(26.5, 0), make_reading(21.5, 1), make_reading(40 * DAY, 1)],
        [
            make_reading(5.5, 0, ch4=99),
            make_reading(10.2, 1),
            make_reading(10.4, 1),
            make_reading(35 * DAY, None),
        ],
    ]
    initial_january_paths = None
    for batch_id, batch in enumerate(batches):
        refresh_summary(store, make_df(spark, batch), batch_id)
        cumulative_df = make_df(
            spark, [row for rows in batches[: batch_id + 1] for row in rows]
        )
        assert_tables_equal(
            store.read(SUMMARY), compute_session_statistics(Closures(cumulative_df))
        )
        january_paths = [
            path
            for path in store.live_paths()
            if "start_month_bucket=2024-01-01" in path
        ]
        assert january_paths and january_paths == (
            initial_january_paths := initial_january_paths or january_paths
        )

    paths_before_replay = store.live_paths()
    refresh_summary(Store(spark, store.folder.uri), make_df(spark, batches[1]), 1)
    assert store.live_paths() == paths_before_replay
