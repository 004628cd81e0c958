"""Tests for the emission report, using a season with known emissions and edge-case data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from lidwise.functions.clock import DAY, HOUR
from lidwise.plans.emissions import queries as emissions
from lidwise.plans.emissions.report import estimate_seasonal_totals
from tests.support import time_at, make_df, make_reading, collect_records, write_trial

# Flux for a rate of 1 ppb/s at 25 degrees Celsius and 1000 hPa, with a chamber height of 1 m.
FLUX_PER_RATE = 100 * 1000 / (8.314 * 298.15)


def make_closure_readings(
    start: int, rate: float, seconds: int = 100, bubble: float = 0
) -> list[dict]:
    """Build readings for one closure, from an analyser that reports half the true CH4."""
    curve = [(t, 2_000 + rate * t + bubble * (t > 50)) for t in range(seconds + 1)]
    active_readings = [
        make_reading(start + t, 2, ch4=ch4 / 2, chamber_tc=25, ps01=1000)
        for t, ch4 in curve
    ]
    return [*active_readings, make_reading(start + seconds + 20, 0)]


def test_report_matches_known_seasonal_emissions(spark, tmp_path):
    valid_rows = [
        row
        for day in (1, 4, 8)
        for row in make_closure_readings(day * DAY, rate=3, bubble=100)
    ]
    spike_row = valid_rows[20] | {"ch4": 9_000.0, "loaded_at": time_at(30 * DAY)}
    false_idle_row = valid_rows[70] | {
        "chamber_status": 0,
        "loaded_at": time_at(30 * DAY),
    }
    rejected_rows = make_closure_readings(2 * DAY, rate=90) + make_closure_readings(
        5 * DAY, rate=90, seconds=30
    )
    plot = {
        "site_id": 1,
        "planted_on": date(2024, 6, 1),
        "harvested_on": date(2024, 6, 10),
    }
    trial = write_trial(
        tmp_path,
        readings=[*valid_rows, spike_row, false_idle_row, *rejected_rows],
        reading_fixes=[
            valid_rows[70]
            | {"fix_id": 1, "issued_at": time_at(31 * DAY), "is_delete": False}
        ],
        span_checks=[
            {"check_id": 1, "analyser_id": 1, "checked_at": time_at(0), "gas": "ch4"}
            | {"certified": 2_000, "measured": 1_000}
        ],
        chambers=[
            {
                "chamber_id": 1,
                "plot_id": 1,
                "analyser_id": 1,
                "volume_m3": 1,
                "area_m2": 1,
            }
        ],
        plots=[plot | {"plot_id": 1, "yield_t_ha": 5}, plot | {"plot_id": 2}],
        field_log=[
            {"entry_id": 1, "plot_id": 1, "started_at": time_at(2 * DAY - HOUR / 4)}
        ],
    )
    measured, unmeasured = collect_records(
        emissions.emission_report(spark, trial).orderBy("plot_id")
    )

    true_total = 4 * FLUX_PER_RATE * 10 * 0.01385856
    expected = {
        "closures_used": 3,
        "closures_rejected": 2,
        "season_days": 10,
        "measured_days": 3,
    }
    expected |= {
        "ch4_kg_ha": true_total,
        "diffusive_kg_ha": true_total * 0.75,
        "bubble_kg_ha": true_total * 0.25,
    }
    expected |= {
        "ch4_co2e_kg_ha": true_total * 27,
        "ch4_co2e_kg_t": true_total * 27 / 5,
    }
    assert {name: measured[name] for name in expected} == pytest.approx(expected)
    assert measured["ch4_kg_ha_low"] < true_total < measured["ch4_kg_ha_high"]
    assert (unmeasured["measured_days"], unmeasured["ch4_kg_ha"]) == (0, None)


def test_totals_are_unbiased_with_nominal_interval_coverage_under_skewed_noise(spark):
    rng = np.random.default_rng(0)
    num_plots = 1_500
    num_days = 100
    fluxes = 150 * np.exp(
        rng.normal(0, 0.4, (num_plots, 1)) + rng.normal(0, 0.5, (num_plots, num_days))
    )
    plot_ids, days = np.nonzero(rng.random((num_plots, num_days)).argsort(axis=1) < 7)
    measured = pd.DataFrame(
        {"plot_id": plot_ids, "day": days, "total_flux": fluxes[plot_ids, days]}
    )
    screened_df = spark.createDataFrame(measured).selectExpr(
        "*",
        "TIMESTAMP_NTZ '2024-06-01' + INTERVAL 1 DAY * day AS active_start",
        "0d AS bubble_flux",
        "string(NULL) AS rejection",
    )
    season = {
        "site_id": 1,
        "planted_on": date(2024, 6, 1),
        "harvested_on": date(2024, 9, 8),
    }
    report = estimate_seasonal_totals(
        screened_df,
        make_df(spark, [season | {"plot_id": n} for n in range(num_plots)], "plots"),
        make_df(spark, [], "soil_probes"),
        make_df(spark, [], "weather"),
    )
    report = report.orderBy("plot_id").toPandas()
    true_totals = fluxes.sum(axis=1) * 0.01385856
    assert report["ch4_kg_ha"].mean() == pytest.approx(true_totals.mean(), rel=0.02)
    in_interval = (report["ch4_kg_ha_low"] <= true_totals) & (
        true_totals <= report["ch4_kg_ha_high"]
    )
    assert 0.93 <= in_interval.mean() <= 0.97


def test_report_has_one_consistent_row_per_plot_on_edge_case_data(spark, awkward_trial):
    report = emissions.emission_report(spark, awkward_trial).toPandas()
    assert sorted(report["plot_id"]) == [1, 2, 3, 4, 5, 6]
    assert (np.isfinite(report["ch4_kg_ha"]) == (report["measured_days"] > 0)).all()
    rows = report.dropna(subset="ch4_kg_ha")
    assert len(rows) > 0
    assert np.allclose(
        rows["diffusive_kg_ha"] + rows["bubble_kg_ha"], rows["ch4_kg_ha"]
    )
    assert (
        rows["ch4_kg_ha"].between(rows["ch4_kg_ha_low"], rows["ch4_kg_ha_high"]).all()
    )
