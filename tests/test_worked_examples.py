"""Small boundary cases for each job, with hand-calculated expected results.

Times are seconds after ``START``. The chambers are sized so that a flux equals its slope.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import exp, sqrt

import pytest

from lidwise.cli import QUERIES
from lidwise.functions.clock import DAY, HOUR
from tests.support import (
    INF,
    NAN,
    time_at,
    make_reading,
    collect_records,
    second_of,
    write_trial,
)

AIR_CONDITIONS = {"chamber_tc": 26.85, "ps01": 1000}
CHAMBERS = [
    {
        "chamber_id": chamber,
        "plot_id": plot,
        "analyser_id": 1,
        "volume_m3": 0.024942,
        "area_m2": 1,
    }
    for chamber, plot in {1: 1, 2: 2, 3: 3, 4: 4, 5: 1}.items()
]
PLOTS = [
    {"plot_id": plot, "site_id": 1, "treatment": treatment}
    for plot, treatment in enumerate(["flooded", "flooded", "drained", "drained"], 1)
]


def june_date(day):
    return date(2024, 6, day)


SEASON_PLOTS = [
    PLOTS[0]
    | {"planted_on": june_date(2), "harvested_on": june_date(12), "yield_t_ha": 4}
]


def make_closure_readings(ch4_by_second: dict, start=0, chamber=1, **overrides):
    """Build a closure's readings from CH4 values by second, plus the idle reading that ends it."""
    active_readings = [
        make_reading(start + t, 2, chamber, **AIR_CONDITIONS | {"ch4": y} | overrides)
        for t, y in ch4_by_second.items()
    ]
    return [
        *active_readings,
        make_reading(start + max(ch4_by_second) + 0.5, 0, chamber, ch4=None),
    ]


def make_linear_closures(*closures):
    """Build readings for ten-second linear closures from ``(start, chamber, flux)`` tuples."""
    return [
        row
        for start, chamber, flux in closures
        for row in make_closure_readings({0: 0, 10: 10 * flux}, start, chamber)
    ]


def make_stepped_closure(*increments, start=0):
    return make_closure_readings(
        {t: sum(increments[:t]) for t in range(len(increments) + 1)}, start
    )


def make_probe_reading(seconds, water_cm, soil_tc=20, plot=1):
    return {
        "plot_id": plot,
        "measured_at": time_at(seconds),
        "water_cm": water_cm,
        "soil_tc": soil_tc,
    }


def make_weather_observation(seconds, pressure):
    return {
        "site_id": 1,
        "observed_at": time_at(seconds),
        "air_tc": 30,
        "pressure_hpa": pressure,
    }


def make_field_log_entry(entry_id, start, end=None, activity="weed"):
    timestamps = {"started_at": time_at(start), "ended_at": time_at(end)}
    return {"entry_id": entry_id, "plot_id": 1, "activity": activity} | timestamps


def make_review(review_id, seconds, verdict):
    return {
        "review_id": review_id,
        "chamber_id": 1,
        "marked_time": time_at(seconds),
        "verdict": verdict,
    }


def make_case(readings, *expected, **tables):
    return {
        "readings": readings,
        "chambers": CHAMBERS,
        "plots": PLOTS,
    } | tables, expected


READINGS_WITH_DUPLICATES = [
    make_reading(0, 0),
    make_reading(1, 2),
    make_reading(1, 2),
    make_reading(1, None),
    make_reading(None, 1),
]
CO2E = 27 * 0.4157568
CASES = {
    "lag_status": make_case(
        READINGS_WITH_DUPLICATES,
        (1, 0, 0, None),
        (1, 1, None, 0),
        (1, 1, 2, None),
        (1, 1, 2, 2),
    ),
    "lead_status": make_case(
        READINGS_WITH_DUPLICATES,
        (1, 0, 0, None),
        (1, 1, None, 2),
        (1, 1, 2, 2),
        (1, 1, 2, None),
    ),
    "gas_slopes": make_case(
        make_closure_readings({0: 0, 1: 2, 2: 1, 3: INF}, n2o=NAN),
        (1, 0, "ch4", 3, 0.5, 0.5, 0.25),
        (1, 0, "co2", 4, 0, 1, None),
        (1, 0, "n2o", 0, None, None, None),
    ),
    "closure_fluxes": make_case(
        make_closure_readings({0: 9, 2: 1}, ps01=500)
        + make_closure_readings({0: 0, 1: 1}, chamber=9),
        (1, 0, 2, 26.85, 500, -2, 0, 0),
        (9, 0, 1, 26.85, 1000, None, None, None),
    ),
    "dry_air_flux": make_case(
        [
            make_reading(t, 2, ch4=100, h2o_li7810=500_000 * t, **AIR_CONDITIONS)
            for t in range(3)
        ],
        (1, 0, 2, 0, 75),
    ),
    "best_linear_window": make_case(
        make_closure_readings({t: 2 * t + 50 * (t < 10) for t in range(0, 81, 5)}),
        (1, 0, 10, 13, 2, 1),
    ),
    "resample_closures": make_case(
        make_closure_readings({0: None, 1: 1, 31: 31, 62: 0, 65: 7}),
        *((1, 0, t, t) for t in range(5, 31, 5)),
        (1, 0, 65, 7),
    ),
    "daily_flux": make_case(
        make_linear_closures((0, 1, 1), (DAY - 1, 1, 3), (0, 5, 6), (DAY, 5, 9)),
        (1, june_date(1), 2, 3, 4, 2),
        (1, june_date(2), 1, 1, 9, None),
    ),
    "diurnal_flux": make_case(
        make_linear_closures(
            (0, 1, 1), (60, 1, 2), (DAY, 1, 4), (HOUR - 1, 1, 17), (HOUR, 2, 2)
        ),
        (1, 0, 4, 6, 3, 1.5),
        (1, 1, 1, 2, 2, 0.5),
    ),
    "seasonal_emissions": make_case(
        make_linear_closures(
            (DAY - 1, 5, 99), (DAY, 1, 2), (3 * DAY, 1, 4), (12 * DAY - 1, 1, 1)
        ),
        (1, 3, june_date(2), june_date(12), 0.01385856 * (2 * 3 + 8 * 2.5)),
        plots=SEASON_PLOTS,
    ),
    "treatment_effects": make_case(
        make_linear_closures((0, 1, 6), (0, 2, 14), (0, 3, 2), (0, 4, 8)),
        (1, "drained", 2, 5, 2, 10, 0.5, -1),
    ),
    "warming_potential": make_case(
        make_linear_closures((DAY, 1, 2), (11 * DAY, 1, 4), (12 * DAY, 1, 99)),
        (1, 10, 0.4157568, 0, CO2E, CO2E / 4),
        plots=SEASON_PLOTS,
    ),
    "flux_rollup": make_case(
        make_linear_closures((-1, 1, 1), (60, 1, 5)),
        (3, 1, "flooded", date(2024, 5, 1), 1, 1, 1, 1),
        (3, 1, "flooded", june_date(1), 1, 1, 5, 5),
        (2, 1, "flooded", None, 2, 1, 3, 5),
        (1, 1, None, None, 2, 1, 3, 5),
        (0, None, None, None, 2, 1, 3, 5),
    ),
    "hot_moments": make_case(
        make_linear_closures(
            *((60 * n, 1, flux) for n, flux in enumerate([-4, 1, 2, 3, 4, 30]))
        ),
        (1, 300, 1, 30, 7.5, 0.75),
    ),
    "flux_with_conditions": make_case(
        make_linear_closures((3 * DAY, 1, 2), (3 * DAY + 1, 5, 3)),
        (1, 3 * DAY, 2, None, 20, 30, 990, 2),
        (5, 3 * DAY + 1, 3, None, None, None, None, 2),
        plots=SEASON_PLOTS,
        soil_probes=[make_probe_reading(2 * DAY, None)] * 2,
        weather=[make_weather_observation(3 * DAY - 2 * HOUR, 990)],
    ),
    "flux_after_field_work": make_case(
        make_linear_closures(
            (0, 1, 1), (DAY - 1, 1, 3), (21 * DAY - 1, 1, 5), (21 * DAY, 5, 99)
        ),
        ("drain", 0, 2, 1, 2),
        ("drain", 20, 1, 1, 5),
        field_log=[
            make_field_log_entry(1, 0, activity=" Drain "),
            make_field_log_entry(2, 0, activity="drain"),
            make_field_log_entry(3, 0),
        ],
    ),
    "temperature_sensitivity": make_case(
        make_linear_closures(
            *((HOUR * n, 1, exp(1 + 0.1 * n + 0.5 * (n % 2))) for n in range(10))
        ),
        ("flooded", 10, 1, 0.1, 0.5, exp(1), 1),
        soil_probes=[make_probe_reading(HOUR * n, n % 2, n) for n in range(10)],
    ),
    "bubble_events": make_case(
        make_stepped_closure(1, 1, 11, 1, 12, 21, 1), (1, 0, 4, 6, 2, 31)
    ),
    "bubble_free_slopes": make_case(
        make_stepped_closure(1, 1, 50, 2, 2), (1, 0, 2, 0, 2, 3, 1)
    ),
    "ebullition_split": make_case(
        make_stepped_closure(1, 1, 11, 1, 16), (1, 0, 1, 6, 3.5, 2.5)
    ),
    "ebullition_share_by_plot": make_case(
        make_stepped_closure(1, 1, 13) + make_stepped_closure(3, 3, start=60),
        (1, 2, 1, 4, 2, 0.5),
    ),
    "ebullition_by_pressure_trend": make_case(
        make_stepped_closure(1, 1, 13)
        + make_stepped_closure(1, start=HOUR - 9)
        + make_stepped_closure(1, start=HOUR),
        (1, "falling", 2, 1, 0.5),
        (1, "unknown", 1, 0, 0),
        weather=[
            make_weather_observation(-3 * HOUR, 1001),
            make_weather_observation(0, 1000),
            make_weather_observation(HOUR, 1002),
        ],
    ),
    "tune_bubble_threshold": make_case(
        make_stepped_closure(1, 1, 11) + make_stepped_closure(1, 1, 4.5, start=60),
        (0, 1, 1, 0, 2 / 3, False),
        (4, 1, 0, 0, 1, True),
        (10, 0, 0, 1, 0, False),
        closure_reviews=[
            make_review(1, 3, " Bubble"),
            make_review(2, 0, "?"),
            make_review(3, 60, "clean"),
        ],
    ),
    "stuck_sensors": make_case(
        [
            make_reading(
                t,
                0,
                ch4=NAN if t == 4 else 7,
                co2=min(t, 2),
                n2o=t,
                ps01=t,
                chamber_tc=t,
            )
            for t in range(11)
        ],
        (1, "ch4", 0, 10, 10, 7),
    ),
    "spike_readings": make_case(
        [
            make_reading(t, 0, n, ch4=(49 + n) * (t == 10))
            for n in (1, 2)
            for t in range(0, 21, 5)
        ],
        (2, 10, 51, 0, 0),
    ),
    "channel_profile": make_case(
        [make_reading(None, 1, ch4=value) for value in (None, NAN, -INF, -9999, 1, 3)],
        (1, "ch4", 1, 2, 1, 2, 1, 3, 2, sqrt(2)),
        *(
            (1, channel, 0, 0, 0, 6, 1, 1, 1, 0)
            for channel in "chamber_status chamber_tc co2 n2o h2o_li7810 h2o_li7820 ppfd ps01".split()
        ),
    ),
    "water_vapour_agreement": make_case(
        [
            make_reading(0, 0, h2o_li7810=x, h2o_li7820=y)
            for x, y in [(0, 1), (6, 13), (3, -9999)]
        ],
        (1, june_date(1), 2, 4, 5, 2, 1),
    ),
    "late_arrival_report": make_case(
        [
            make_reading(t, 0, loaded_at=time_at(loaded_seconds))
            for t, loaded_seconds in [(2, 1), (1, DAY + 1), (0, DAY + 1)]
        ],
        (1, june_date(1), 1, 0, 0, -1),
        (1, june_date(2), 2, 1, 2, DAY + 1),
    ),
    "closure_quality_flags": make_case(
        [
            row
            for n, duration in enumerate([59.5, 60, 900, 900.5], 1)
            for row in make_closure_readings(
                {t: t for t in [*range(9), duration]}, chamber=n
            )
        ],
        (1, 0, 59.5, 10, 1, 0, "short"),
        (2, 0, 60, 10, 1, 0, "ok"),
        (3, 0, 900, 10, 1, 0, "ok"),
        (4, 0, 900.5, 10, 1, 0, "long"),
    ),
    "closure_gaps": make_case(
        make_closure_readings(dict.fromkeys([0, 1, 3, 13, 23.5], 1)),
        (1, 0, 13, 23.5, 10.5, 6),
    ),
    "chamber_duty_daily": make_case(
        make_closure_readings({DAY - 1.5: 1, 2 * DAY: 1}),
        (1, june_date(1), 1, 1.5),
        (1, june_date(2), 0, DAY),
        (1, june_date(3), 0, 0),
    ),
    "analyser_conflicts": make_case(
        make_linear_closures((0, 2, 1), (9.5, 1, 1), (19.5, 3, 1), (0, 9, 1)),
        (1, 1, 9.5, 2, 0, 0.5),
    ),
    "disturbed_closures": make_case(
        make_linear_closures((1800, 1, 1), (1801, 5, 1)),
        (1, 1800, 1, 2, 8, "flood", None),
        field_log=[
            make_field_log_entry(7, 0, -50),
            make_field_log_entry(8, -99, 0, " FLOOD"),
        ],
    ),
    "water_regime_audit": make_case(
        [],
        (1, "flooded", 5, -9, 1, 72, "midseason_drain", False),
        (2, "flooded", 3, -1, 0, 0, "flooded", True),
        (3, "drained", 0, None, 0, 0, None, None),
        plots=PLOTS[:3],
        soil_probes=[
            *(
                make_probe_reading(DAY * d, cm)
                for d, cm in {0: -1, 1: NAN, 3: -2, 4: 0, 5: -9, 20: -9}.items()
            ),
            *(make_probe_reading(t, -1, plot=2) for t in (0, 0, 3 * DAY - 1)),
            make_probe_reading(4 * DAY, 1, plot=2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected cases, run concurrently since one small query leaves most cores idle."""

    def run_case(name, folder):
        return collect_records(
            QUERIES[name](spark.newSession(), write_trial(folder, **CASES[name][0]))
        )

    selected_items = [
        item for item in request.session.items if item.function is test_worked_example
    ]
    case_names = [item.callspec.params["name"] for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in case_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_worked_example(results, name):
    def normalize_value(value):
        value = second_of(value) if isinstance(value, datetime) else value
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    actual = [
        tuple(map(normalize_value, row.values())) for row in results[name].result()
    ]
    expected = CASES[name][1]
    assert len(actual) == len(expected) and all(
        row in actual for row in expected
    ), actual
