"""Test the session extraction rules against small, hand-computed cases."""

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from lidwise.operators.closures import Closures
from lidwise.plans.extraction import sessions
from lidwise.plans.stages.queries import sort_periods
from lidwise.settings import BLOCK_SECONDS
from tests.support import (
    INF,
    NAN,
    make_readings_per_second,
    make_df,
    make_reading,
    collect_records,
    second_of,
    settings,
    make_two_chamber_readings,
)


def to_session_tuples(summary) -> list[tuple]:
    """Return (chamber, start, end, duration, total records, active records) in session order."""
    return [
        (
            row["chamber_id"],
            second_of(row["active_start"]),
            second_of(row["active_end"]),
        )
        + (row["duration_seconds"], row["total_records"], row["active_records"])
        for row in sorted(
            collect_records(summary), key=lambda row: row["session_number"]
        )
    ]


def test_session_starts_are_paired_with_matching_ends(spark):
    summary = sessions.session_summary(
        Closures(make_df(spark, make_two_chamber_readings()))
    )
    assert to_session_tuples(summary) == [
        (1, 10, 14, 4, 15, 5),
        (1, 25, 28, 3, 14, 4),
        (2, 0, 2, 2, 8, 3),
        (2, 17, 19, 2, 8, 3),
    ]
    assert {row["session_key"]: row["avg_ch4"] for row in collect_records(summary)} == {
        "Chamber_1_Session_1": 2012.0,
        "Chamber_1_Session_2": 2026.5,
        "Chamber_2_Session_3": 2003.5,
        "Chamber_2_Session_4": 2015.5,
    }


CASES = {
    "buffers overlap": (
        make_readings_per_second([0, 1, 1, 0, 1, 1, 0]),
        [(1, 2, 1, 7, 4), (4, 5, 1, 7, 4)],
    ),
    "single readings are no sessions": (make_readings_per_second([1, 0, 1]), []),
    "a long gap splits nothing": (
        [make_reading(0, 1), make_reading(86400, 1)],
        [(0, 86400, 86400, 2, 2)],
    ),
    "duration counts boundaries": (
        [make_reading(0.9, 1), make_reading(2.1, 1)],
        [(0.9, 2.1, 2, 2, 2)],
    ),
    "null splits yet counts as active": (
        make_readings_per_second([1, 1, None, 1, 1]),
        [(0, 1, 1, 5, 5), (3, 4, 1, 5, 5)],
    ),
    "odd statuses are active": (
        make_readings_per_second([-0.0, 1, NAN, -1, INF, 0]),
        [(1, 4, 3, 6, 4)],
    ),
    "the buffer is inclusive": (
        [
            make_reading(10, 1),
            make_reading(11, 1),
            *(make_reading(t, 0) for t in (4.999999, 5, 16, 16.000001)),
        ],
        [(10, 11, 1, 4, 2)],
    ),
    "idle comes first at a tied time": (
        [
            make_reading(0, 1),
            make_reading(1, 1),
            make_reading(1, 0),
            make_reading(2, 1),
        ],
        [(1, 2, 1, 4, 3)],
    ),
    "a fault comes before idle at a tied time": (
        [
            make_reading(0, 1),
            make_reading(1, -1),
            make_reading(1, 0),
            make_reading(1, 2),
            make_reading(2, 1),
        ],
        [(0, 1, 1, 5, 4), (1, 2, 1, 5, 4)],
    ),
    "readings without a key are dropped": (
        [
            *make_readings_per_second([1, 1]),
            make_reading(None, 1),
            make_reading(0, 1, None),
            make_reading(1, 1, None),
        ],
        [(0, 1, 1, 2, 2)],
    ),
    "times before 1970": (
        [make_reading(-2e9 - 0.5, 1), make_reading(-2e9 + 0.25, 1)],
        [(-2e9 - 0.5, -2e9 + 0.25, 1, 2, 2)],
    ),
}


@pytest.fixture(scope="module")
def case_sessions(spark) -> list[tuple]:
    """Extract sessions for all cases at once, using a separate chamber ID for each case."""
    rows = [
        row | {"chamber_id": row["chamber_id"] and case_index}
        for case_index, (readings, _) in enumerate(CASES.values())
        for row in readings
    ]
    return to_session_tuples(sessions.session_summary(Closures(make_df(spark, rows))))


@pytest.mark.parametrize("case", CASES)
def test_edge_case(case_sessions, case):
    chamber = list(CASES).index(case)
    assert [row[1:] for row in case_sessions if row[0] == chamber] == CASES[case][1]


def test_means_skip_null_and_nan(spark):
    rows = [
        make_reading(t, 1, ch4=ch4, co2=NAN) for t, ch4 in enumerate([1, NAN, None, 3])
    ]
    [row] = collect_records(
        sessions.compute_session_statistics(Closures(make_df(spark, rows)))
    )
    assert (row["total_records"], row["avg_ch4"], row["avg_co2"]) == (4, 2.0, None)


def test_buffer_can_exceed_block_width(spark):
    with settings(spark, {BLOCK_SECONDS.key: 2}):
        closures = Closures(
            make_df(spark, make_readings_per_second([0] * 20 + [1, 1] + [0] * 20))
        )
        assert to_session_tuples(sessions.session_summary(closures, 9.5)) == [
            (1, 20, 21, 1, 20, 2)
        ]


def test_sort_periods_returns_rows_in_session_order(spark, awkward_trial):
    rows = [
        tuple(row.values())
        for row in collect_records(sort_periods(spark, awkward_trial))
    ]
    assert rows and rows == sorted(rows)


STATUS_ORDER = [None, -1.0, 0.0, 2.0, NAN]


@hypothesis_settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    logged=st.lists(
        st.tuples(
            st.integers(1, 3),
            st.integers(-40, 40),
            st.sampled_from([0, 1, 2, 3, 3, 3, 4]),
        ),
        min_size=30,
        max_size=120,
    ),
    block_seconds=st.sampled_from([1, 3, 10, 600]),
)
def test_runs_match_sequential_scan_for_any_block_width(spark, logged, block_seconds):
    expected, run = [], None
    for chamber, half_seconds, rank in sorted(logged):
        if not STATUS_ORDER[rank]:
            run = None
        elif run and run[0] == chamber:
            run[2] = half_seconds / 2
        else:
            expected.append(run := [chamber, half_seconds / 2, half_seconds / 2])

    rows = [
        make_reading(time / 2, STATUS_ORDER[rank], chamber)
        for chamber, time, rank in logged
    ]
    with settings(spark, {BLOCK_SECONDS.key: block_seconds}):
        runs = collect_records(Closures(make_df(spark, rows)).runs())
    actual = [
        [
            run["chamber_id"],
            second_of(run["active_start"]),
            second_of(run["active_end"]),
        ]
        for run in runs
    ]
    assert sorted(actual) == expected
