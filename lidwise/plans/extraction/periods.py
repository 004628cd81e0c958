"""Find chambers' active periods and the readings at their boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import duration_seconds, seconds
from lidwise.functions.status import has_key, is_active
from lidwise.operators.closures import Closures
from lidwise.operators.numbering import number_rows
from lidwise.operators.series import LongSeries
from lidwise.schemas import PERIOD_COLUMNS, READING_KEY

# A session includes readings up to this many seconds before and after its active period.
BUFFER_SECONDS = 5


def add_session_numbers(periods: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` and a 1-based ``session_number`` ordered by chamber, start, end."""
    df = periods.withColumn(
        "duration_seconds", duration_seconds("active_start", "active_end")
    )
    return number_rows(df, PERIOD_COLUMNS, "session_number")


def add_buffer_bounds(
    periods: DataFrame, buffer_seconds: float = BUFFER_SECONDS
) -> DataFrame:
    """Add the inclusive bounds of each period's session."""
    return periods.withColumns(
        {
            "buffer_start": F.col("active_start") - seconds(buffer_seconds),
            "buffer_end": F.col("active_end") + seconds(buffer_seconds),
        }
    )


def active_periods(
    closures: Closures, buffer_seconds: float = BUFFER_SECONDS
) -> DataFrame:
    """Return one row per closure, with its duration, session number and buffered bounds."""
    return add_buffer_bounds(add_session_numbers(closures.periods()), buffer_seconds)


def get_distinct_adjacent_statuses(
    readings: DataFrame, keep: Column | None = None
) -> DataFrame:
    """Return distinct (chamber, time, status) rows with their counts and previous/next statuses."""
    status_counts = (
        readings.filter(has_key())
        .groupBy(*READING_KEY, "chamber_status")
        .agg(F.count("*").alias("copies"))
    )
    series = LongSeries(["chamber_id"], "reading_time", ties=("chamber_status",))
    return series.with_neighbours(
        status_counts, "chamber_status", keep=keep
    ).selectExpr(
        *status_counts.columns,
        "previous.chamber_status AS prev_status",
        "next.chamber_status AS next_status",
    )


def add_adjacent_statuses(readings: DataFrame) -> DataFrame:
    """Return each reading's chamber, time and status, with ``prev_status`` and ``next_status``.

    Duplicate readings are treated as consecutive rows. They are counted before the shuffle and
    exploded again in chunks of 1,000, so that no single row holds them all.
    """
    return (
        get_distinct_adjacent_statuses(readings)
        .selectExpr("*", "explode(sequence(1L, copies, 1000L)) AS first_copy")
        .selectExpr(
            "*",
            "explode(sequence(first_copy, least(first_copy + 999, copies))) AS copy",
        )
        .selectExpr(
            *READING_KEY,
            "chamber_status",
            "if(copy = 1, prev_status, chamber_status) AS prev_status",
            "if(copy = copies, next_status, chamber_status) AS next_status",
        )
    )


def find_run_boundaries(readings: DataFrame) -> DataFrame:
    """Return each active run's first and last readings. A single-reading run yields one row."""
    between_active = is_active("previous.chamber_status") & is_active(
        "next.chamber_status"
    )
    statuses = get_distinct_adjacent_statuses(
        readings, keep=is_active() & ~between_active
    )
    # Duplicate readings are consecutive, so only the first and last can be run boundaries.
    boundary_rows_sql = """inline(if(copies = 1,
        array(struct(prev_status, next_status)),
        array(struct(prev_status, chamber_status AS next_status),
              struct(chamber_status AS prev_status, next_status))))"""
    return (
        statuses.selectExpr(*READING_KEY, "chamber_status", boundary_rows_sql)
        .withColumns(
            {"is_start": ~is_active("prev_status"), "is_end": ~is_active("next_status")}
        )
        .filter("is_start OR is_end")
    )
