"""Tests that streams match batch results across micro-batch boundaries, restarts and replays."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lidwise.plans.extraction.incremental import SUMMARY
from lidwise.plans.ingest.loading import LOGGER_READINGS
from lidwise.settings import BUCKET_BYTES, READING_BUCKET_BYTES
from lidwise.sinks.store import Store
from lidwise.sources.tables import Trial
from lidwise.streaming import boards, events, ingest
from lidwise.streaming.runner import read_parquet_stream
from tests.support import (
    START,
    make_arrow_table,
    assert_tables_equal,
    make_reading,
    collect_records,
    second_of,
    settings,
    run_sql_file,
)


class MicroBatchRunner:
    """Writes one input batch at a time and runs the streaming query to completion after each."""

    def __init__(self, store: Store, folder):
        self.store = store
        self.folder = folder
        self.deliveries = 0
        folder.mkdir()

    def deliver(
        self, start_query, *batches: list[dict], table: str = "readings"
    ) -> None:
        for rows in batches:
            self.deliveries += 1
            pq.write_table(
                make_arrow_table(table, rows),
                self.folder / f"{self.deliveries}.parquet",
            )
            stream_df = read_parquet_stream(self.store.spark, str(self.folder), table)
            start_query(stream_df, self.store).awaitTermination()


@pytest.fixture
def inbox(spark, store, tmp_path) -> Iterator[MicroBatchRunner]:
    """Yield a runner whose store splits all multi-chamber buckets, so batches touch only some state."""
    with settings(spark, {BUCKET_BYTES.key: 1, READING_BUCKET_BYTES.key: 1}):
        yield MicroBatchRunner(store, tmp_path / "inbox")


def split_into_batches(trial: str, time_column: str) -> list[list[dict]]:
    """Split readings into four uneven batches by ``time_column``, keeping each second in one batch."""

    def truncate_to_second(row):
        return (row[time_column] or START).replace(microsecond=0)

    rows = collect_records(pq.read_table(f"{trial}/readings.parquet"))
    timestamps = sorted(map(truncate_to_second, rows))
    boundaries = [
        timestamps[int(len(timestamps) * quantile)] for quantile in (0.1, 0.13, 0.55)
    ]
    return [
        [
            row
            for row in rows
            if sum(truncate_to_second(row) > boundary for boundary in boundaries) == n
        ]
        for n in range(4)
    ]


def test_logger_lines_are_ingested_exactly_once(inbox, store, awkward_trial):
    lines = collect_records(pq.read_table(f"{awkward_trial}/logger_lines.parquet"))
    inbox.deliver(
        ingest.start_logger_ingest, lines[300:], lines[:320], table="logger_lines"
    )
    assert_tables_equal(
        store.read(LOGGER_READINGS), run_sql_file("logger_readings", awkward_trial)
    )


def test_removes_duplicates_regardless_of_lateness(inbox, store, awkward_trial):
    inbox.deliver(ingest.start_dedupe, *split_into_batches(awkward_trial, "loaded_at"))
    assert_tables_equal(
        store.read(ingest.DISTINCT_READINGS),
        run_sql_file("distinct_readings", awkward_trial),
    )


def test_minute_means_and_late_readings_reconcile_with_input_count(
    inbox, store, awkward_trial
):
    inbox.deliver(
        boards.start_minute_means, *split_into_batches(awkward_trial, "loaded_at")
    )
    means_df = boards.minute_means(store)
    assert_tables_equal(means_df, run_sql_file("minute_means", awkward_trial))
    aggregated_count = sum(row["row_count"] for row in collect_records(means_df))
    late_df = store.read(boards.LATE_READINGS)
    assert (
        0
        < late_df.count()
        == run_sql_file("ordered_readings", awkward_trial).num_rows - aggregated_count
    )


def test_chamber_state_matches_batch_result(inbox, store, awkward_trial):
    inbox.deliver(
        boards.start_chamber_state, *split_into_batches(awkward_trial, "loaded_at")
    )
    assert_tables_equal(
        boards.chamber_state(store), run_sql_file("chamber_state", awkward_trial)
    )


def test_late_idle_reading_updates_shut_since(inbox, store):
    shut_since_seconds = []
    for batch in (
        [make_reading(t, 1) for t in (0, 10, 20)],
        [make_reading(5, 0)],
        [make_reading(7, 2)],
    ):
        inbox.deliver(boards.start_chamber_state, batch)
        shut_since_seconds += [
            second_of(row["shut_since"])
            for row in collect_records(boards.chamber_state(store))
        ]
    assert shut_since_seconds == [0, 10, 7]


def test_finished_periods_match_batch_result(inbox, store, awkward_trial):
    inbox.deliver(
        events.start_active_periods, *split_into_batches(awkward_trial, "reading_time")
    )
    assert_tables_equal(
        store.read(events.FINISHED_PERIODS),
        run_sql_file("finished_periods", awkward_trial),
    )


def test_closure_is_emitted_in_the_batch_that_ends_it(inbox, store):
    inbox.deliver(
        events.start_active_periods, [make_reading(0, 1)], [], [make_reading(9_000, 2)]
    )
    assert store.read(events.FINISHED_PERIODS).isEmpty()
    inbox.deliver(
        events.start_active_periods, [make_reading(9_001, None), make_reading(9_002, 1)]
    )
    [period] = collect_records(store.read(events.FINISHED_PERIODS))
    assert (period["duration_seconds"], period["closure_readings"]) == (9_000, 2)


def test_finished_fluxes_match_batch_result(spark, inbox, store, awkward_trial):
    def start_query(readings, target_store):
        return events.start_closure_flux(
            readings, Trial(spark, awkward_trial).chambers, target_store
        )

    inbox.deliver(start_query, *split_into_batches(awkward_trial, "reading_time"))
    assert_tables_equal(
        store.read(events.FINISHED_FLUXES),
        run_sql_file("finished_fluxes", awkward_trial),
    )


def test_bubble_alerts_match_batch_result(inbox, store, awkward_trial):
    inbox.deliver(
        events.start_bubble_alerts, *split_into_batches(awkward_trial, "reading_time")
    )
    assert_tables_equal(
        store.read(events.BUBBLE_ALERTS), run_sql_file("bubble_alerts", awkward_trial)
    )


def test_batch_replay_after_crash_is_idempotent(inbox, store, monkeypatch):
    def apply_then_crash(*args):
        Store.apply_batch(store, *args)
        raise RuntimeError("made-up crash before Spark records the batch")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "apply_batch", apply_then_crash)
        inbox.deliver(
            boards.start_minute_means, [make_reading(0, 1), make_reading(1, 1)]
        )
    inbox.deliver(boards.start_minute_means, [make_reading(2, 1)])
    assert [
        row["row_count"] for row in collect_records(boards.minute_means(store))
    ] == [3]
