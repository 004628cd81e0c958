"""Entry points that run the extraction jobs on a directory of tables.

Jobs that write output take an ``output_dir``, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from lidwise.plans.extraction import periods, sessions
from lidwise.plans.extraction.lookup import get_latest_request
from lidwise.schemas import PERIOD_COLUMNS
from lidwise.scratch import create_scratch_folder
from lidwise.sources.tables import Trial


def active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chamber's active periods with session number, duration and buffered bounds."""
    return periods.active_periods(Trial(spark, data_dir).closures)


def status_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that start or end a chamber's active period."""
    return periods.find_run_boundaries(Trial(spark, data_dir).measurements)


def session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active period's readings plus five seconds either side, labelled by session."""
    return sessions.build_session_rows(Trial(spark, data_dir).closures)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration, reading count, and mean gas levels and temperature."""
    return sessions.session_summary(Trial(spark, data_dir).closures)


def slice_chamber_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for all requested chamber and time ranges."""
    trial = Trial(spark, data_dir)
    return sessions.extract_requested_ranges(
        trial.measurements, trial.table("slice_requests")
    )


def lookup_chamber_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for the latest requested range in time order, without a full scan."""
    trial = Trial(spark, data_dir)
    return get_latest_request(trial.table("slice_requests")).in_table(
        trial.as_stored("readings")
    )
