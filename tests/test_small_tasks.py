"""Test that scan and shuffle tasks are sized by row count and session settings are restored."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lidwise import scratch
from lidwise.cli import QUERIES
from lidwise.settings import TASK_ROWS
from lidwise.tasks import limit_task_size
from tests.support import make_arrow_table, make_reading, settings, write_trial

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
PARTITIONS = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture(scope="module")
def trial(tmp_path_factory) -> str:
    """Write a trial with four closures of 100 readings each, in Parquet row groups of 40."""
    trial_dir = tmp_path_factory.mktemp("trial")
    dimensions = {"volume_m3": 1.0, "area_m2": 1.0}
    chambers = [{"chamber_id": n, "plot_id": 1} | dimensions for n in range(4)]
    write_trial(trial_dir, chambers=chambers, plots=[{"plot_id": 1, "site_id": 1}])
    rows = [
        make_reading(s, 1, n, ch4=2000.0 + s + s % 3)
        for n in range(4)
        for s in range(100)
    ]
    pq.write_table(
        make_arrow_table("readings", rows),
        trial_dir / "readings.parquet",
        row_group_size=40,
    )
    return str(trial_dir)


@pytest.fixture
def shares(spark, trial, monkeypatch) -> list[tuple[int, int]]:
    """Record (max readings per scan task, shuffle partition count) at each scratch table write."""

    def record_and_write(df, path, write=scratch._write_and_reread):
        by_partition = spark.read.parquet(f"{trial}/readings.parquet").groupBy(
            F.spark_partition_id()
        )
        max_rows = max(row_count for _, row_count in by_partition.count().collect())
        partition_stats.append((max_rows, int(spark.conf.get(PARTITIONS))))
        return write(df, path)

    partition_stats = []
    monkeypatch.setattr(scratch, "_write_and_reread", record_and_write)
    return partition_stats


def test_closure_detection_respects_task_row_limit(spark, trial, shares):
    with settings(spark, {TASK_ROWS.key: 40}):
        assert QUERIES["resample_closures"](spark, trial).count() == 80
    assert [max_rows for max_rows, _ in shares] == [40]


def test_limit_task_size_keeps_stricter_limits_and_restores_settings_on_failure(spark):
    def get_limits() -> list[str | None]:
        return [
            spark.conf.get(key, None)
            for key in (SPLIT_BYTES, ADVISORY_PARTITION_SIZE_KEY, PARTITIONS)
        ]

    with settings(spark, {SPLIT_BYTES: "1m", PARTITIONS: 8}):
        with pytest.raises(EOFError), limit_task_size(spark, 250_000_000):
            assert get_limits() == ["1048576", "4000000", "1000"]
            raise EOFError
        assert get_limits() == ["1m", None, "8"]


@pytest.mark.parametrize(
    ("name", "rows"),
    [("emission_report", 1), ("dedupe_readings", 400), ("calibrate_readings", 400)],
)
def test_cleaning_readings_respects_task_row_limit(spark, trial, shares, name, rows):
    with settings(spark, {TASK_ROWS.key: 40}):
        assert QUERIES[name](spark, trial).count() == rows
    assert set(shares) == {(40, max(10, spark.sparkContext.defaultParallelism))}
