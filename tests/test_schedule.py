"""Test missed-closure detection against hand-computed boundary cases for each rule."""

from lidwise.operators.closures import Closures
from lidwise.plans.quality.schedule import find_missed_closures
from tests.support import make_df, make_reading, collect_records, second_of

GAP, TICK = 1_800, 0.000001


def make_closure_readings(chamber: int, start: float, end: float) -> list[dict]:
    return [
        make_reading(start, 1, chamber),
        make_reading(end, 1, chamber),
        make_reading(end + TICK, 0, chamber),
    ]


def test_missed_closure_reports_first_matching_cause(spark):
    next_round_start = 2 * GAP + TICK
    readings = [
        *make_closure_readings(1, 0, 60),
        *make_closure_readings(1, 100, 160),
        *make_closure_readings(2, GAP, next_round_start),
        *make_closure_readings(1, next_round_start, next_round_start + 60),
        make_reading(-GAP, None, 3),
        make_reading(-GAP - TICK, 0, 4),
        make_reading(next_round_start + GAP, 1, 4),
        *make_closure_readings(6, 0, 60),
        *make_closure_readings(99, 0, 60),
    ]
    analyser_by_chamber = {1: 7, 2: 7, 3: 7, 4: 7, 5: 7, 6: None, 8: 9}
    chambers = [
        {"chamber_id": key, "analyser_id": value}
        for key, value in analyser_by_chamber.items()
    ]
    missed_df = find_missed_closures(
        Closures(make_df(spark, readings)), make_df(spark, chambers, "chambers")
    )
    actual = [
        (row["chamber_id"], *map(second_of, (row["round_start"], row["last_start"])))
        + (row["chambers_measured"], row["cause"])
        for row in collect_records(missed_df)
    ]
    assert sorted(actual) == [
        (2, next_round_start, next_round_start, 1, "still_shut"),
        (3, 0, GAP, 2, "not_shut"),
        (3, next_round_start, next_round_start, 1, "silent"),
        (4, 0, GAP, 2, "silent"),
        (4, next_round_start, next_round_start, 1, "not_shut"),
        (5, 0, GAP, 2, "silent"),
        (5, next_round_start, next_round_start, 1, "silent"),
    ]
