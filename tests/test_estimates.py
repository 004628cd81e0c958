"""Tests comparing sketches, sampling and bootstrap estimates with exact results."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from lidwise.plans.models.bootstrap import bootstrap_treatment_intervals
from lidwise.plans.quality import queries as quality
from lidwise.plans.quality.sketches import PERCENTILES
from lidwise.schemas import GASES
from lidwise.settings import MAX_GROUP_ROWS
from tests.support import (
    assert_tables_equal,
    make_df,
    collect_records,
    settings,
    run_sql_file,
)


@pytest.fixture(params=["field data", "awkward data"])
def trial(request, data_root, awkward_trial) -> str:
    return str(data_root / "sf0.1") if request.param == "field data" else awkward_trial


def test_approx_gas_quantiles_are_within_rank_error_bound(spark, trial):
    readings = pd.read_parquet(f"{trial}/readings.parquet", dtype_backend="pyarrow")
    readings = readings.dropna(subset=["chamber_id", "chamber_status"])
    readings = readings.assign(is_shut=readings["chamber_status"] != 0)
    values = readings.melt(["chamber_id", "is_shut"], GASES)
    values = values[np.isfinite(values["value"].to_numpy(float, na_value=np.nan))]
    groups = dict(list(values.groupby(["chamber_id", "is_shut", "variable"])["value"]))
    rows = collect_records(quality.approx_gas_quantiles(spark, trial))
    assert len(rows) == len(groups)
    for row in rows:
        sorted_values = np.sort(
            groups[row["chamber_id"], row["is_shut"], row["gas"]].to_numpy(float)
        )
        assert row["points"] == len(sorted_values)
        for name, quantile in PERCENTILES.items():
            ranks = np.flatnonzero(sorted_values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_values)).min()
                <= 0.005 * len(sorted_values) + 1
            )


def test_approx_coverage_is_within_five_percent_of_exact_counts(spark, trial):
    readings = pd.read_parquet(f"{trial}/readings.parquet")
    readings = readings[np.isfinite(readings["ch4"])].dropna(
        subset=["chamber_id", "reading_time"]
    )
    readings = readings.assign(minute=readings["reading_time"].dt.floor("min"))
    day = readings["minute"].dt.date.astype(str)
    readings_by_span = dict(
        [("all", readings), *readings.groupby(day), *readings.groupby(day.str[:7])]
    )
    actual = {
        row["time_span"]: row
        for row in collect_records(quality.approx_coverage(spark, trial))
    }
    assert actual.keys() == readings_by_span.keys()
    for span, rows in readings_by_span.items():
        assert actual[span]["row_count"] == len(rows)
        exact = rows["chamber_id"].nunique(), len(
            rows.drop_duplicates(["chamber_id", "minute"])
        )
        estimates = actual[span]["chamber_count"], actual[span]["chamber_minutes"]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_review_sample_is_unbiased_deterministic_and_excludes_reviewed_closures(
    spark, trial
):
    sample_df = quality.review_sample(spark, trial)
    candidates = run_sql_file("unreviewed_closures", trial).to_pandas()
    candidates["rank"] = candidates.groupby("chamber_id")["active_start"].rank()
    ranked_sample = (
        sample_df.toArrow()
        .to_pandas()
        .merge(candidates, how="left", validate="one_to_one")
    )
    assert ranked_sample["rank"].notna().all()
    expected_counts = candidates["chamber_id"].value_counts().clip(upper=5)
    assert (
        ranked_sample["chamber_id"].value_counts().to_dict()
        == expected_counts.to_dict()
    )
    assert (
        0.4 < ((ranked_sample["rank"] - 0.5) / ranked_sample["unreviewed"]).mean() < 0.6
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_tables_equal(quality.review_sample(spark, trial), sample_df)


@pytest.mark.parametrize("shard_plots", [100, 2], ids=["one shard", "shards"])
def test_bootstrap_intervals_match_full_enumeration(spark, shard_plots):
    fluxes_by_treatment = {
        "wet": [3, 4.5, 9, 20, 21.5, 80],
        "dry": [-1, 2],
        "lone": [7],
        None: [1],
    }
    plots = list(
        enumerate(
            (treatment, flux)
            for treatment, values in fluxes_by_treatment.items()
            for flux in values
        )
    )
    fluxes_df = spark.createDataFrame(
        [(n, float(flux)) for n, (_, flux) in plots], "plot_id long, ch4_flux double"
    )
    plots_df = make_df(
        spark,
        [{"plot_id": n, "treatment": treatment} for n, (treatment, _) in plots],
        "plots",
    )
    intervals = bootstrap_treatment_intervals(
        fluxes_df, plots_df, shard_plots=shard_plots
    ).toArrow()
    with settings(spark, {MAX_GROUP_ROWS.key: 3}):
        rerun_df = bootstrap_treatment_intervals(
            fluxes_df.repartition(3), plots_df, shard_plots=shard_plots
        )
        assert_tables_equal(rerun_df, intervals, tolerance=0)
    assert sorted(intervals["treatment"].to_pylist()) == ["dry", "lone", "wet"]
    for row in collect_records(intervals):
        values = fluxes_by_treatment[row["treatment"]]
        means = np.mean(list(product(values, repeat=len(values))), axis=1)
        p1, p5, p95, p99 = np.percentile(means, [1, 5, 95, 99], method="inverted_cdf")
        assert (row["plot_count"], row["mean_flux"]) == (len(values), np.mean(values))
        assert p1 <= row["ci_low"] <= p5 and p95 <= row["ci_high"] <= p99
