from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from lidwise.folders import get_task_file_system
from lidwise.plans.emissions.queries import emission_report
from lidwise.scratch import materialize, materialize_result, get_shared_folder


def list_scratch_tables(spark):
    _, path = get_task_file_system(get_shared_folder(spark).uri)
    return set(Path(path).glob("lidwise-table*"))


def test_emission_report_cleans_up_intermediate_tables(spark, data_root):
    tables_before = list_scratch_tables(spark)
    trial_dir = data_root / "sf0.001"
    report = emission_report(spark, str(trial_dir))
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert (
        len(report.collect())
        == spark.read.parquet(str(trial_dir / "plots.parquet")).count()
    )


def test_failed_job_cleans_up_intermediate_tables_and_preserves_input(spark):
    input_df = materialize(spark.range(3))
    intermediate_tables = set()

    def failing_job():
        tables_before = list_scratch_tables(spark)
        materialized_df = materialize(input_df)
        intermediate_tables.update(list_scratch_tables(spark) - tables_before)
        return materialized_df.select("absent")

    with pytest.raises(AnalysisException):
        materialize_result(spark, failing_job)
    assert intermediate_tables and not intermediate_tables & list_scratch_tables(spark)
    assert input_df.count() == 3
