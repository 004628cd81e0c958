"""Build sessions: numbered periods with their readings and a time buffer on either side.

A reading may belong to several sessions, and duplicate readings are preserved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.labels import session_key
from lidwise.functions.numbers import nan_to_null
from lidwise.functions.status import is_not_idle
from lidwise.operators.closures import Closures
from lidwise.operators.intervals import interval_join
from lidwise.plans.extraction.periods import BUFFER_SECONDS, add_session_numbers
from lidwise.schemas import (
    CLOSURE_KEY,
    MEASUREMENT_TYPES,
    MEASUREMENT_COLUMNS,
    PERIOD_COLUMNS,
)

# Schema of the exported session rows.
SESSION_ROW_TYPES = {
    **MEASUREMENT_TYPES,
    "session_number": "bigint",
    "active_start": "timestamp_ntz",
    "active_end": "timestamp_ntz",
    "duration_seconds": "bigint",
    "is_active": "boolean",
}

# Maps each mean column in the summary to its source column.
MEAN_SOURCE_COLUMNS = {"avg_ch4": "ch4", "avg_co2": "co2", "avg_temp": "chamber_tc"}
STATISTIC_TYPES = {
    "total_records": "bigint",
    "active_records": "bigint",
    **dict.fromkeys(MEAN_SOURCE_COLUMNS, "double"),
    "min_timestamp": "timestamp_ntz",
    "max_timestamp": "timestamp_ntz",
}
SUMMARY_TYPES = {
    "session_key": "string",
    "chamber_id": "bigint",
    "session_number": "bigint",
    "active_start": "timestamp_ntz",
    "active_end": "timestamp_ntz",
    "duration_seconds": "bigint",
    **STATISTIC_TYPES,
}


def build_session_rows(
    closures: Closures,
    buffer_seconds: float = BUFFER_SECONDS,
    summary: DataFrame | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Return one row per session and reading. Pass ``summary`` to reuse its session numbers."""
    sessions = (
        add_session_numbers(closures.stored().periods()) if summary is None else summary
    )
    labels = sessions.select(*CLOSURE_KEY, "session_number", "duration_seconds")
    return format_session_rows(
        closures.buffered_readings(buffer_seconds, labels, in_ranges)
    )


def format_session_rows(joined: DataFrame) -> DataFrame:
    """Project readings joined to numbered periods to the session row schema plus session key."""
    flagged = joined.withColumn("is_active", is_not_idle())
    return flagged.select(*SESSION_ROW_TYPES, session_key().alias("session_key"))


def compute_session_statistics(
    closures: Closures, buffer_seconds: float = BUFFER_SECONDS
) -> DataFrame:
    """Compute counts, means and time bounds per buffered session. Means ignore null and NaN."""
    return (
        closures.buffered_readings(buffer_seconds)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(is_not_idle()).alias("active_records"),
            *(
                F.avg(nan_to_null(source)).alias(name)
                for name, source in MEAN_SOURCE_COLUMNS.items()
            ),
            F.min("reading_time").alias("min_timestamp"),
            F.max("reading_time").alias("max_timestamp"),
        )
    )


def session_summary(
    closures: Closures, buffer_seconds: float = BUFFER_SECONDS
) -> DataFrame:
    """Return one row per session. Sessions are numbered after aggregation has reduced the data."""
    return format_summary(compute_session_statistics(closures, buffer_seconds))


def format_summary(statistics: DataFrame) -> DataFrame:
    return (
        add_session_numbers(statistics)
        .withColumn("session_key", session_key())
        .select(*SUMMARY_TYPES)
    )


def extract_requested_ranges(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's chamber readings from ``from_time`` to ``to_time``, inclusive."""
    matched_readings = interval_join(
        readings, requests, ["chamber_id"], "reading_time", "from_time", "to_time"
    )
    return matched_readings.select("request_id", *MEASUREMENT_COLUMNS)
