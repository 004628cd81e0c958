"""Queries for each extraction stage over a directory of input tables, in pipeline order."""

from pyspark.sql import DataFrame, SparkSession

from lidwise.functions import clock, labels
from lidwise.functions.status import has_key, is_not_idle
from lidwise.operators.numbering import number_rows_within_groups
from lidwise.plans.extraction import periods, sessions
from lidwise.schemas import (
    CLOSURE_KEY,
    MEASUREMENT_COLUMNS,
    PERIOD_COLUMNS,
    READING_KEY,
    VALUE_COLUMNS,
)
from lidwise.scratch import create_scratch_folder
from lidwise.sources.tables import Trial


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the readings table with its declared schema."""
    return Trial(spark, data_dir).table("readings")


def project_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eleven measurement columns used by the extraction."""
    return Trial(spark, data_dir).measurements


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's zero-based sort ``position`` within its chamber."""
    readings = project_measurements(spark, data_dir).filter(has_key())
    return number_rows_within_groups(
        readings, ["chamber_id"], ["reading_time", *VALUE_COLUMNS]
    ).drop("group_rows")


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose status is neither null nor 0."""
    return project_measurements(spark, data_dir).filter("chamber_status != 0")


def flag_is_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``is_active`` flag used in exports to every reading."""
    return project_measurements(spark, data_dir).withColumn("is_active", is_not_idle())


def lag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's chamber, time and status, with the previous reading's status."""
    return periods.add_adjacent_statuses(project_measurements(spark, data_dir)).drop(
        "next_status"
    )


def lead_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's chamber, time and status, with the next reading's status."""
    return periods.add_adjacent_statuses(project_measurements(spark, data_dir)).drop(
        "prev_status"
    )


def pair_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each active run, including zero-duration runs."""
    return Trial(spark, data_dir).closures.runs().select(*PERIOD_COLUMNS)


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps at which chambers became active."""
    return pair_runs(spark, data_dir).drop("active_end")


def session_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last timestamps at which chambers were active before going idle."""
    return pair_runs(spark, data_dir).drop("active_start")


def filter_positive_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that end strictly after they start."""
    return Trial(spark, data_dir).closures.periods()


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each period's duration, measured as the number of whole-second boundaries it crosses."""
    duration = clock.duration_seconds("active_start", "active_end")
    return filter_positive_periods(spark, data_dir).withColumn(
        "duration_seconds", duration
    )


def buffer_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add bounds that extend each period by a five-second buffer on either side."""
    return periods.add_buffer_bounds(filter_positive_periods(spark, data_dir))


def sort_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the periods in session order: by chamber, then start time."""
    return filter_positive_periods(spark, data_dir).orderBy(*PERIOD_COLUMNS)


def number_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each period's session number, counting from 1 across all chambers."""
    return periods.add_session_numbers(filter_positive_periods(spark, data_dir)).drop(
        "duration_seconds"
    )


def session_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's two export names: its session key and its bundle name."""
    return number_sessions(spark, data_dir).select(
        *CLOSURE_KEY,
        labels.session_key().alias("session_key"),
        labels.bundle_name().alias("bundle"),
    )


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each period to its chamber's readings within the buffered bounds."""
    joined = Trial(spark, data_dir).closures.buffered_readings(periods.BUFFER_SECONDS)
    return joined.select(*MEASUREMENT_COLUMNS, "active_start", "active_end")


def annotate_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session labels of each extracted reading."""
    return sessions.build_session_rows(Trial(spark, data_dir).closures).select(
        *READING_KEY, "session_number", "active_start", "active_end", "duration_seconds"
    )


def combine_chamber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all session rows with their chamber's bundle. Shared readings repeat per session."""
    session_rows = sessions.build_session_rows(Trial(spark, data_dir).closures)
    return session_rows.select(
        labels.bundle_name().alias("bundle"), *sessions.SESSION_ROW_TYPES
    )


def distinct_chambers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chambers that have at least one session, and therefore a bundle."""
    return filter_positive_periods(spark, data_dir).select("chamber_id").distinct()


def session_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary columns that depend only on session boundaries."""
    numbered = periods.add_session_numbers(filter_positive_periods(spark, data_dir))
    return numbered.withColumn("session_key", labels.session_key())


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's total and non-idle reading counts."""
    return _select_session_statistics(
        spark, data_dir, "total_records", "active_records"
    )


def session_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's mean CH4, CO2 and temperature, including the buffer."""
    return _select_session_statistics(spark, data_dir, *sessions.MEAN_SOURCE_COLUMNS)


def session_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest reading timestamp in each session."""
    return _select_session_statistics(spark, data_dir, "min_timestamp", "max_timestamp")


def _select_session_statistics(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    statistics = sessions.compute_session_statistics(Trial(spark, data_dir).closures)
    return statistics.select(*CLOSURE_KEY, *columns)
