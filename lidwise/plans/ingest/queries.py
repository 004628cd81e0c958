"""Ingestion jobs that run on a directory of input tables.

Jobs that persist tables take a ``store_dir``, which defaults to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from lidwise.plans.ingest import calibration, corrections, loading
from lidwise.schemas import GASES, READING_KEY
from lidwise.scratch import create_scratch_folder
from lidwise.sinks.store import Store
from lidwise.sources.tables import Trial
from lidwise.tasks import materialize_in_small_tasks


def load_logger_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load valid logger lines into a typed table and return it. Invalid lines are quarantined."""
    store = Store(spark, store_dir or create_scratch_folder(spark, "store"))
    loading.load_lines(store, Trial(spark, data_dir).table("logger_lines"))
    return store.read(loading.LOGGER_READINGS)


def logger_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logger file's line counts by validation outcome and its time range."""
    return loading.audit_files(Trial(spark, data_dir).table("logger_lines"))


def append_logger_readings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append incoming logger readings to the stored readings, skipping duplicates."""
    trial = Trial(spark, data_dir)
    store = Store(spark, store_dir or create_scratch_folder(spark, "store"))
    loading.initialize_readings(store, trial.table("readings"))
    return loading.append_lines(store, trial.table("logger_lines"))


def archive_sorted_readings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive the readings, partitioned by date and sorted for range scans; return a summary."""
    store = Store(spark, store_dir or create_scratch_folder(spark, "store"))
    loading.archive_readings(store, Trial(spark, data_dir).measurements)
    return loading.summarize_archive(store)


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and conflicting readings to one row per chamber and time."""
    return materialize_in_small_tasks(
        Trial(spark, data_dir).table("readings"), corrections.dedupe_readings
    )


def merge_reading_fixes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge corrections into the stored readings, and return the merged table."""
    trial = Trial(spark, data_dir)
    store = Store(spark, store_dir or create_scratch_folder(spark, "store"))
    loading.initialize_readings(store, trial.table("readings"))
    corrections.merge_fixes(store, trial.table("reading_fixes"))
    return store.read(loading.READINGS)


def closure_changes_after_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closures that corrections would add, remove or change."""
    trial = Trial(spark, data_dir)
    return corrections.find_closure_changes(
        trial.measurements, trial.table("reading_fixes")
    )


def calibrate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct gas readings for analyser drift."""
    trial = Trial(spark, data_dir)
    span_checks = trial.table("span_checks")
    calibrated = materialize_in_small_tasks(
        trial.measurements, calibration.calibrate, trial.chambers, span_checks
    )
    return calibrated.select(*READING_KEY, *GASES, "ch4_factor")
