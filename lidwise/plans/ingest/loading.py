"""Load logger text and raw readings into stored tables. Every load is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import calendar_date
from lidwise.functions.numbers import total
from lidwise.functions.status import has_key, is_active
from lidwise.schemas import MEASUREMENT_TYPES, READING_KEY, TABLE_TYPES, VALUE_COLUMNS
from lidwise.scratch import materialize
from lidwise.sinks.store import (
    BY_READING_DATE,
    Partitioning,
    Store,
    Table,
    StagedUpdate,
    define_readings_table,
)
from lidwise.sources.logger_text import (
    LINE_KEY,
    OUTCOMES,
    parse_accepted_readings,
    validate_lines,
    parse_line_time,
    get_rejected_lines,
)
from lidwise.sources.tables import conform_to_schema

READINGS = define_readings_table(
    "readings", {**TABLE_TYPES["readings"], "fix_id": "bigint"}
)
ARCHIVE = Table("archive", MEASUREMENT_TYPES, BY_READING_DATE, sort_by=READING_KEY)
NULL_KEY_READINGS = Table("unplaced_readings", MEASUREMENT_TYPES)
LOGGER_READINGS = define_readings_table(
    "logger_readings", dict.fromkeys(LINE_KEY, "bigint") | MEASUREMENT_TYPES
)
# Bucket by file and line range, so that a very large malformed file does not skew one bucket.
QUARANTINE = Table(
    "quarantine",
    {**TABLE_TYPES["logger_lines"], "file_name": "string", "reason": "string"},
    Partitioning(
        "bucket",
        "NULL",
        by_chamber=True,
        chamber="xxhash64(file_id, line_no div 50000)",
    ),
    sort_by=LINE_KEY,
)


def load_lines(store: Store, lines: DataFrame) -> None:
    """Append new accepted lines to ``LOGGER_READINGS`` and new rejected lines to ``QUARANTINE``."""
    with store.update() as update:
        add_lines(store, update, lines)


def add_lines(store: Store, update: StagedUpdate, lines: DataFrame) -> None:
    """Stage the ``load_lines`` appends in an existing update, reading only affected partitions."""
    validated = materialize(validate_lines(lines))
    accepted = parse_accepted_readings(validated)
    existing = store.read(LOGGER_READINGS, store.touched(LOGGER_READINGS, accepted))
    update.append(LOGGER_READINGS, accepted.join(existing, LINE_KEY, "anti"))
    update.append(QUARANTINE, _newly_rejected(store, validated))


def quarantine_lines(store: Store, validated: DataFrame) -> None:
    """Append new rejected lines to ``QUARANTINE`` without loading the accepted lines."""
    with store.update() as update:
        update.append(QUARANTINE, _newly_rejected(store, validated))


def _newly_rejected(store: Store, validated: DataFrame) -> DataFrame:
    rejected = get_rejected_lines(validated)
    existing = store.read(QUARANTINE, store.touched(QUARANTINE, rejected))
    return rejected.join(existing, LINE_KEY, "anti")


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's line counts by outcome and the time range of its accepted lines."""
    accepted_time = F.when(F.col("outcome") == "accepted", parse_line_time())
    return (
        validate_lines(lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
            F.min(accepted_time).alias("first_time"),
            F.max(accepted_time).alias("last_time"),
        )
    )


def initialize_readings(store: Store, readings: DataFrame) -> None:
    """Seed ``READINGS`` from an existing table. Does nothing if it was already seeded."""
    initial_rows = readings.withColumn("fix_id", F.lit(None))
    store.apply_batch(
        "adopted",
        0,
        lambda _, update, batch: update.append(READINGS, batch),
        initial_rows,
    )


def append_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Insert logger readings whose key is not in ``READINGS`` and return row counts per chamber.

    Lines are deduplicated on chamber and time, keeping the first by file and line number.
    """
    first_line = F.min_by(F.struct(*VALUE_COLUMNS), F.struct(*LINE_KEY))
    incoming = materialize(
        parse_accepted_readings(validate_lines(lines))
        .groupBy(*READING_KEY)
        .agg(first_line.alias("values"), F.count("*").alias("lines"))
        .select(*READING_KEY, "values.*", "lines")
    )
    readings_before = store.read(READINGS)
    existing_keys = (
        store.read(READINGS, store.touched(READINGS, incoming))
        .select(*READING_KEY)
        .distinct()
    )
    new_rows = incoming.join(existing_keys, READING_KEY, "anti")
    with store.update() as update:
        update.append(
            READINGS,
            new_rows.withColumns(
                {"loaded_at": F.localtimestamp(), "fix_id": F.lit(None)}
            ),
        )
    row_counts = (
        readings_before.selectExpr(
            "chamber_id", "1 AS rows_before", "0 AS rows_after", "0 AS lines"
        )
        .union(store.read(READINGS).selectExpr("chamber_id", "0", "1", "0"))
        .union(incoming.selectExpr("chamber_id", "0", "0", "lines"))
    )
    return (
        row_counts.filter("chamber_id IS NOT NULL")
        .groupBy("chamber_id")
        .agg(
            *(
                total(name).alias(name)
                for name in ("rows_before", "rows_after", "lines")
            )
        )
        .withColumn("inserted", F.expr("rows_after - rows_before"))
        .withColumn("already_known", F.expr("lines - inserted"))
        .select("chamber_id", "rows_before", "inserted", "already_known", "rows_after")
    )


def archive_readings(store: Store, readings: DataFrame) -> None:
    """Overwrite ``ARCHIVE``. Readings with a null chamber or time go to ``NULL_KEY_READINGS``."""
    measurements = conform_to_schema(readings)
    with store.update() as update:
        update.replace(ARCHIVE, measurements.filter(has_key()))
        update.replace(NULL_KEY_READINGS, measurements.filter(~has_key()))


def summarize_archive(store: Store) -> DataFrame:
    """Return the archive's row counts and time range per date and chamber."""
    return (
        store.read(ARCHIVE)
        .groupBy(calendar_date("reading_time").alias("reading_date"), "chamber_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_active()).alias("active_rows"),
            F.min("reading_time").alias("first_time"),
            F.max("reading_time").alias("last_time"),
        )
    )
