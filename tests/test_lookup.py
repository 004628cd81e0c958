"""Test that range lookups return the same rows from every source type and limit the data read."""

from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from lidwise.plans.extraction.lookup import Lookup
from lidwise.plans.ingest.loading import ARCHIVE, archive_readings
from lidwise.schemas import LOGGER_HEADERS, MEASUREMENT_COLUMNS
from lidwise.sources.database import Database
from tests.support import (
    NAN,
    make_arrow_table,
    time_at,
    make_df,
    make_reading,
    collect_records,
    second_of,
)

SECONDS_PER_DAY = 86_400
MATCHING_READINGS = [
    make_reading(0, None, ch4=NAN),
    make_reading(5, 1),
    make_reading(5, 1),
    make_reading(700.000001, 0),
]
NON_MATCHING_READINGS = [
    *(
        make_reading(second, 1)
        for second in (
            -9 * SECONDS_PER_DAY,
            -0.000001,
            700.000002,
            9 * SECONDS_PER_DAY,
            None,
        )
    ),
    *(make_reading(5, 1, chamber) for chamber in (2, None)),
]
LOOKUP = Lookup(1, time_at(0), time_at(700.000001))
ISO_TIMESTAMP_SQL = (
    "strftime(reading_time - INTERVAL 210 MINUTE, '%Y-%m-%dT%H:%M:%S.%f-03:30')"
)
TIMESTAMPTZ_SQL = "reading_time AT TIME ZONE 'UTC'"


def assert_lookup_result(df) -> None:
    rows = collect_records(df)
    assert (
        list(rows[0]) == [*MEASUREMENT_COLUMNS, "time_rank"]
        and str(rows[0]["ch4"]) == "nan"
    )
    ranks = [(second_of(row["reading_time"]), row["time_rank"]) for row in rows]
    assert ranks == [(0, 1), (5, 2), (5, 2), (700.000001, 4)]


def cast_key_columns(connection, time_expr: str, chamber_expr: str = "chamber_id"):
    connection.register(
        "logged",
        make_arrow_table(
            "readings", [*NON_MATCHING_READINGS, *reversed(MATCHING_READINGS)]
        ),
    )
    query = f"SELECT * REPLACE ({time_expr} AS reading_time, {chamber_expr} AS chamber_id) FROM logged"
    return connection.sql(query)


@pytest.mark.parametrize("time", ["reading_time", ISO_TIMESTAMP_SQL, TIMESTAMPTZ_SQL])
def test_bounds_are_pushed_down_to_parquet_in_source_types(
    spark, tmp_path, monkeypatch, time
):
    with duckdb.connect() as connection:
        table = cast_key_columns(
            connection, time, "chamber_id::DOUBLE"
        ).to_arrow_table()
        connection.from_arrow(table.rename_columns(LOGGER_HEADERS)).to_parquet(
            f"{tmp_path}/a"
        )
    plans = []
    monkeypatch.setattr(
        "lidwise.plans.extraction.lookup.materialize",
        lambda df: plans.append(df._jdf.queryExecution().sparkPlan()) or df,
    )
    assert_lookup_result(LOOKUP.in_table(spark.read.parquet(str(tmp_path))))
    pushed_filters = plans[0].collectLeaves().head().metadata().apply("PushedFilters")
    for predicate in (
        "EqualTo(ChamberID",
        "GreaterThanOrEqual(TIMESTAMP",
        "LessThanOrEqual(TIMESTAMP",
    ):
        assert predicate in pushed_filters


def test_lookup_prunes_date_partitions(spark, tmp_path, store):
    readings = make_df(spark, MATCHING_READINGS + NON_MATCHING_READINGS)
    partitioned_path = str(tmp_path / "by_date")
    archive_readings(store, readings)
    dated_df = readings.withColumn("reading_date", F.col("reading_time").cast("date"))
    dated_df.write.partitionBy("reading_date").parquet(partitioned_path)
    out_of_range_files = [
        file
        for day in ("2024-05-23", "2024-06-10")
        for file in tmp_path.rglob(f"reading_date={day}/*.parquet")
    ]
    assert len(out_of_range_files) == 4
    for file in out_of_range_files:
        file.write_text("Corrupted on purpose, so that reading it would fail.")
    assert_lookup_result(LOOKUP.in_store(store, ARCHIVE))
    assert_lookup_result(
        LOOKUP.in_table(spark.read.schema(dated_df.schema).parquet(partitioned_path))
    )


@pytest.mark.parametrize(
    ("time", "chamber", "rows_read"),
    [
        ("reading_time", "chamber_id", 4),
        ("reading_time::TIMESTAMP_NS", "chamber_id::DOUBLE", 4),
        (TIMESTAMPTZ_SQL, "chamber_id", 4),
        (ISO_TIMESTAMP_SQL, "chamber_id || '.0'", 6),
    ],
)
def test_range_filter_is_pushed_down_to_database(
    spark, tmp_path, monkeypatch, time, chamber, rows_read
):
    path, counts = str(tmp_path / "field.duckdb"), []
    with duckdb.connect(path) as connection:
        cast_key_columns(connection, time, chamber).to_table("raw")
        connection.execute("CREATE VIEW seen AS FROM raw")
    monkeypatch.setattr(
        Database, "verify_count", lambda *args: counts.append(args[2].count())
    )
    assert_lookup_result(LOOKUP.in_database(spark, path, "seen"))
    assert counts == [rows_read]


def test_timezone_aware_extreme_and_reversed_bounds(spark):
    readings = make_df(spark, MATCHING_READINGS + NON_MATCHING_READINGS)
    tz = timezone(timedelta(hours=7))
    start = time_at(7 * 3_600).replace(tzinfo=tz)
    assert_lookup_result(Lookup(1, start, LOOKUP.to_time).in_table(readings))
    string_time_df = readings.withColumn(
        "reading_time", F.col("reading_time").cast("string")
    )
    assert Lookup(1, datetime.min, datetime.max).in_table(string_time_df).count() == 8
    assert Lookup(1, time_at(5), time_at(0)).in_table(readings).isEmpty()
