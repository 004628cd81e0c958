"""Test the physical plan properties that let the jobs scale out on a cluster."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from lidwise.operators.closures import Closures
from lidwise.plans.ebullition import queries as ebullition
from lidwise.plans.extraction import queries as extraction
from lidwise.plans.extraction.sessions import compute_session_statistics
from lidwise.plans.flux import queries as flux
from lidwise.plans.ingest import queries as ingest
from lidwise.plans.quality import queries as quality
from lidwise.scratch import CHECKPOINT_DIR_KEY, materialize, get_shared_folder
from lidwise.settings import MAX_BROADCAST_ROWS
from lidwise.sources.tables import Trial
from tests.support import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        extraction.status_edges,
        extraction.slice_chamber_ranges,
        quality.stuck_sensors,
        quality.spike_readings,
        flux.daily_flux,
        flux.flux_with_conditions,
        flux.flux_after_field_work,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, awkward_trial, plan_of, query
):
    plan = plan_of(query(spark, awkward_trial))
    assert "readings.parquet" in plan
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|InArrow", plan
    )


def test_closure_changes_after_fixes_does_not_rescan_readings(
    spark, awkward_trial, plan_of
):
    plan = plan_of(ingest.closure_changes_after_fixes(spark, awkward_trial))
    assert "readings.parquet" not in plan
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|InArrow", plan
    )


def test_scans_prune_columns_and_push_down_filters(spark, awkward_trial, plan_of):
    plan = plan_of(Trial(spark, awkward_trial).closures.periods())
    plan += plan_of(flux.daily_flux(spark, awkward_trial))
    scans = re.findall(
        r"readings.parquet\]\nPushedFilters: (.*)\nReadSchema: struct<(.*)>", plan
    )
    assert sorted(len(columns.split(",")) for _, columns in scans) == [3, 6]
    assert all("IsNotNull(reading_time)" in filters for filters, _ in scans)


def test_index_is_broadcast_only_when_row_count_is_within_limit(
    spark, awkward_trial, plan_of
):
    closures = Trial(spark, awkward_trial).closures
    for df in (
        compute_session_statistics(closures),
        flux.daily_flux(spark, awkward_trial),
    ):
        plan = plan_of(df)
        assert "BroadcastHashJoin" in plan and not re.search(
            r"hashpartitioning\(.*block", plan
        )
    with settings(spark, {MAX_BROADCAST_ROWS.key: 10}):
        assert "Broadcast" not in plan_of(closures.readings())


def test_review_sample_applies_group_limit_before_shuffle(
    spark, awkward_trial, plan_of
):
    assert "row_number(), 5, Partial" in plan_of(
        quality.review_sample(spark, awkward_trial)
    )


def test_bubble_events_shuffles_once_for_normal_sized_closures(
    spark, awkward_trial, plan_of
):
    plan = plan_of(ebullition.bubble_events(spark, awkward_trial))
    assert plan.count("hashpartitioning") == 1


def test_heavily_duplicated_reading_triggers_skew_join(spark, plan_of):
    readings = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id div 3000) AS chamber_id",
        "TIMESTAMP_NTZ '2024-06-01' + INTERVAL 1 SECOND * if(id % 3 = 0, 0, id) AS reading_time",
        "1d AS chamber_status",
        *(
            f"rand({seed}) AS {name}"
            for seed, name in enumerate(["ch4", "co2", "chamber_tc"])
        ),
    )
    skew_join_conf = {
        MAX_BROADCAST_ROWS.key: 1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        statistics = compute_session_statistics(Closures(readings))
        assert sum(row.total_records for row in statistics.collect()) == 90_000
        assert "skew=true" in plan_of(statistics)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(mock_spark)
