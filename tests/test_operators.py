"""Test the time-series operators on random rows against naive reference implementations."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from lidwise.functions.clock import from_micros
from lidwise.operators.groups import map_groups
from lidwise.operators.intervals import as_of_join, interval_join
from lidwise.operators.numbering import number_rows
from lidwise.operators.quantiles import sorted_quantiles
from lidwise.operators.series import LongSeries, RunningAggregate, ShortSeries
from lidwise.operators.stretches import find_constant_runs
from lidwise.settings import BLOCK_SECONDS
from tests.support import assert_tables_equal, settings

# (key, second, value) rows, skewed towards key 0, with times before and after the Unix epoch.
_random = random.Random(11)
ROWS = [
    (key, second, _random.choice([None, 1, 2, 2, 2, 2, 2, 7]))
    for key, count in enumerate([300, 40, 1])
    for second in sorted(_random.sample(range(-200, 200), count))
]


def seconds_to_timestamp(seconds_col: str):
    return from_micros(F.col(seconds_col) * 1_000_000)


@pytest.fixture
def points(spark):
    """Yield the rows with short time blocks and partition coalescing off to mimic a cluster."""
    overrides = {
        BLOCK_SECONDS.key: 5,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        df = spark.createDataFrame(ROWS, "key long, second long, value long")
        yield df.withColumn("time", seconds_to_timestamp("second"))


def test_long_and_short_series_agree(points):
    def add_window_columns(series):
        df = series.with_running(
            series.with_neighbours(points, "second", "value"),
            total=RunningAggregate(F.sum, "value"),
            lowest_ahead=RunningAggregate(F.min, "value", backwards=True),
        )
        df = series.with_median(
            series.with_overall(df, top=F.max("value")), "second", "middle"
        )
        return df.select(sorted(df.columns))

    assert_tables_equal(
        add_window_columns(LongSeries(["key"], "time")),
        add_window_columns(ShortSeries(["key"], "time")),
    )


@pytest.mark.parametrize("min_rows", [1, 4])
def test_find_constant_runs(points, min_rows):
    runs = [list(rows) for _, rows in groupby(ROWS, lambda row: (row[0], row[2]))]
    expected = {
        (rows[0][0], rows[0][2], rows[0][1], rows[-1][1], len(rows))
        for rows in runs
        if len(rows) >= min_rows
    }
    blocked_df = points.withColumn("block", F.floor(F.col("second") / 5))
    actual = find_constant_runs(
        blocked_df, ["key"], "second", F.col("value"), min_rows
    ).collect()
    assert len(actual) == len(expected) and set(actual) == expected


def test_interval_join_handles_zero_length_to_very_long_intervals(spark, points):
    lengths = [-1, 0, 4, 315, 320, 325, 20_480, 10**10]
    bounds = [
        (key, end - length, end)
        for key in (0, 1)
        for end in (-195, 3)
        for length in lengths
    ]
    intervals = spark.createDataFrame(bounds, "key long, low long, high long")
    intervals = intervals.withColumns(
        {"start": seconds_to_timestamp("low"), "end": seconds_to_timestamp("high")}
    )
    joined_df = interval_join(points, intervals, ["key"], "time", "start", "end")
    assert sorted(joined_df.select("key", "low", "high", "second").collect()) == sorted(
        (key, low, high, row[1])
        for key, low, high in bounds
        for row in ROWS
        if row[0] == key and low <= row[1] <= high
    )


@pytest.mark.parametrize("tolerance", [0, 9])
def test_as_of_join(spark, points, tolerance):
    events = spark.range(-210, 220).selectExpr(
        "explode(array(1, 2, NULL)) AS key", "id AS asked"
    )
    events = events.withColumn("asked_at", seconds_to_timestamp("asked"))
    actual = as_of_join(
        events, points, ["key"], "asked_at", "time", tolerance
    ).collect()
    assert len(actual) == events.count()
    for event in actual:
        key_rows = [row for row in ROWS if row[0] == event.key]
        matches = [row for row in key_rows if 0 <= event.asked - row[1] <= tolerance]
        assert (event.second, event.value) == (
            matches[-1][1:] if matches else (None, None)
        )


def test_rows_are_numbered_across_partitions(points):
    numbered_df = number_rows(points.repartition(5), ["key", "second"], "n")
    assert len(numbered_df.inputFiles()) > 1
    actual = sorted(numbered_df.select("n", "key", "second", "value").collect())
    assert actual == [(n, *row) for n, row in enumerate(ROWS, 1)]


def test_sorted_quantiles_interpolate(points):
    probabilities = {"lowest": 0, "third": 1 / 3, "highest": 1}
    for key, *actual in sorted_quantiles(
        points, ["key"], "second", probabilities
    ).collect():
        seconds = [row[1] for row in ROWS if row[0] == key]
        assert actual == pytest.approx(
            np.quantile(seconds, list(probabilities.values()))
        )


def test_map_groups_handles_groups_spanning_arrow_batches(spark, points):
    def summarize_groups(groups):
        return {"rows": groups.sizes, "first": groups["second"][groups.starts]}

    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
        "spark.sql.shuffle.partitions": 1,
    }
    with settings(spark, small_batch_conf):
        actual = map_groups(
            points, ["key"], ["second"], summarize_groups, "rows long, first long"
        ).collect()
    groups = [list(rows) for _, rows in groupby(ROWS, lambda row: row[0])]
    assert sorted(actual) == [(rows[0][0], len(rows), rows[0][1]) for rows in groups]
