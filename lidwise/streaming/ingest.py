"""Streaming ingestion that deduplicates lines and readings, however late a duplicate arrives."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lidwise.functions.status import has_key
from lidwise.plans.ingest.loading import add_lines
from lidwise.schemas import MEASUREMENT_COLUMNS, TABLE_TYPES
from lidwise.sinks.store import Store, StagedUpdate, define_readings_table
from lidwise.streaming.runner import start_stream

DISTINCT_READINGS = define_readings_table("distinct_readings", TABLE_TYPES["readings"])


def start_logger_ingest(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Load logger lines, in any order, into ``LOGGER_READINGS`` and ``QUARANTINE``."""
    return start_stream("logger_ingest", add_lines, lines, store, every)


def start_dedupe(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each distinct reading to ``DISTINCT_READINGS`` when it first arrives."""
    return start_stream("dedupe", _append_deduplicated, readings, store, every)


def _append_deduplicated(store: Store, update: StagedUpdate, batch: DataFrame) -> None:
    """Deduplicate the batch and append the readings not already in the target table.

    The table itself is the deduplication state. Only the batch's dates and buckets are read.
    """
    keyed_readings = batch.filter(has_key())
    incoming = keyed_readings.groupBy(*MEASUREMENT_COLUMNS).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    existing = store.read(
        DISTINCT_READINGS, store.touched(DISTINCT_READINGS, keyed_readings)
    )
    join_condition = reduce(
        and_,
        (incoming[name].eqNullSafe(existing[name]) for name in MEASUREMENT_COLUMNS),
    )
    update.append(DISTINCT_READINGS, incoming.join(existing, join_condition, "anti"))
