"""Entry points that run the emission report on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from lidwise.operators.closures import Closures
from lidwise.plans.emissions import report
from lidwise.scratch import materialize_result
from lidwise.sources.tables import Trial
from lidwise.tasks import limit_task_size


def screened_closure_fluxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's input closures with their corrected fluxes and any rejection reason."""
    trial = Trial(spark, data_dir)
    readings = report.clean_readings(
        trial.table("readings"),
        trial.table("reading_fixes"),
        trial.chambers,
        trial.table("span_checks"),
    )
    return report.screened_fluxes(
        Closures(readings), trial.chambers, trial.table("field_log")
    )


def emission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonal CH4 per plot: corrected, screened, split and gap-filled, with uncertainty."""
    trial = Trial(spark, data_dir)

    def compute_totals() -> DataFrame:
        return report.estimate_seasonal_totals(
            screened_closure_fluxes(spark, data_dir),
            trial.plots,
            trial.table("soil_probes"),
            trial.table("weather"),
        )

    with limit_task_size(spark, trial.table("readings").count()):
        return materialize_result(spark, compute_totals)
