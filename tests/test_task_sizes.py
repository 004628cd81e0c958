"""Tests that task count, rather than task size, scales with the number of readings."""

import re

import pytest

from lidwise import scratch
from lidwise.cli import QUERIES
from lidwise.settings import TASK_ROWS
from tests.support import make_reading, settings, write_trial

# Expected output row count of each per-closure analysis for the trial fixture below.
ANALYSES = {
    "best_linear_window": 4,
    "robust_slopes": 4,
    "resample_closures": 80,
    "ebullition_split": 4,
    "ebullition_share_by_plot": 1,
    "closure_change_points": 4,
    "ebullition_by_pressure_trend": 1,
    "screened_closure_fluxes": 4,
}


@pytest.fixture(scope="module")
def trial(tmp_path_factory) -> str:
    """Write a single-plot trial with four closures of 100 readings each."""
    chamber_ids = range(1, 5)
    chamber_attributes = {"plot_id": 1, "volume_m3": 1.0, "area_m2": 1.0}
    return write_trial(
        tmp_path_factory.mktemp("trial"),
        readings=[
            make_reading(s, 1, n, ch4=2000.0 + s + s % 3)
            for n in chamber_ids
            for s in range(100)
        ],
        chambers=[
            {"chamber_id": chamber} | chamber_attributes for chamber in chamber_ids
        ],
        plots=[{"plot_id": 1, "site_id": 1}],
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_closure_partition_count_scales_with_reading_count(
    spark, trial, monkeypatch, capsys, name
):
    def explain_and_write(df, path, write=scratch._write_and_reread):
        df.explain()
        return write(df, path)

    monkeypatch.setattr(scratch, "_write_and_reread", explain_and_write)
    with settings(spark, {TASK_ROWS.key: 40}):
        assert (
            scratch.materialize(QUERIES[name](spark, trial)).count() == ANALYSES[name]
        )
    repartition_pattern = (
        r"hashpartitioning\(chamber_id#\w+, active_start#\w+, (\d+)\), REPARTITION"
    )
    expected_partitions = max(10, spark.sparkContext.defaultParallelism)
    assert set(re.findall(repartition_pattern, capsys.readouterr().out)) == {
        str(expected_partitions)
    }
