"""Resumable export of chamber bundles that can be interrupted at any point."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidwise.plans.extraction.exported import of_kind, read_bundles
from lidwise.plans.extraction.job import export_rows
from lidwise.plans.extraction.sessions import SESSION_ROW_TYPES
from lidwise.scratch import materialize, scratch_scope
from lidwise.sources.exports import ExportFolder

_RECEIPT_SCHEMA = "chamber_id bigint, fingerprint string, attempt int"


def export_bundles(
    rows: DataFrame,
    folder: str,
    stop_after_chamber: int | None = None,
    batch_upper_bounds: Sequence[int] = (),
) -> int:
    """Export the CSV bundles that are not yet complete and return the attempt number.

    The manifest stores a receipt for each bundle with a fingerprint of its rows. A bundle is
    skipped only if all its parts exist unmodified and its fingerprint matches the current rows.
    ``stop_after_chamber`` defers higher ids, so an export can be spread over several runs.

    Bundles are published only after all have been staged, so an early failure saves no progress.
    ``batch_upper_bounds`` are chamber ids that split a long export into batches published in turn.
    """
    with scratch_scope():
        return _export_pending(rows, folder, stop_after_chamber, batch_upper_bounds)


def _export_pending(
    rows: DataFrame,
    folder: str,
    stop_after_chamber: int | None,
    batch_upper_bounds: Sequence[int],
) -> int:
    """Export pending bundles, materializing the rows so fingerprints and batches share one join.

    If the rows are range-partitioned by chamber, each batch also skips the other batches' files.
    """
    output = ExportFolder(rows.sparkSession, folder)
    files = materialize(output.files(of_kind("chamber") & (F.col("format") == "csv")))
    attempt = 1 + (_parse_receipts(files).agg(F.max("attempt")).first()[0] or 0)

    if stop_after_chamber is not None:
        rows = rows.filter(F.col("chamber_id") <= stop_after_chamber)
    rows = materialize(rows.select(*SESSION_ROW_TYPES))
    completed = _parse_receipts(output.intact(files))
    pending = materialize(
        _compute_fingerprints(rows).join(
            completed, ["chamber_id", "fingerprint"], "anti"
        )
    )
    receipt = F.to_json(
        F.struct("chamber_id", "fingerprint", F.lit(attempt).alias("attempt"))
    )
    for batch in _split_into_batches(
        rows.join(pending, "chamber_id"), batch_upper_bounds
    ):
        export_rows(
            batch, folder, ["chamber"], more_keys=["fingerprint"], receipt=receipt
        )
    return attempt


def get_bundle_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each exported bundle's sessions and records, with the attempt that wrote it."""
    keys = ["chamber_id", "session_number"]
    sessions = read_bundles(spark, folder, keys).groupBy(*keys).count()
    bundles = sessions.groupBy("chamber_id").agg(
        F.count("*").alias("sessions"),
        F.sum("count").alias("total_records"),
        F.min("session_number").alias("first_session"),
    )
    attempts = _parse_receipts(
        ExportFolder(spark, folder).files(of_kind("chamber"))
    ).drop("fingerprint")
    return bundles.join(attempts, "chamber_id", "left")


def _split_into_batches(
    rows: DataFrame, upper_bounds: Sequence[int]
) -> Iterator[DataFrame]:
    remaining = rows
    for upper_bound in sorted(set(upper_bounds)):
        yield remaining.filter(F.col("chamber_id") <= upper_bound)
        remaining = rows.filter(F.col("chamber_id") > upper_bound)
    yield remaining


def _parse_receipts(files: DataFrame) -> DataFrame:
    first_parts = files.filter("first_row = 0 AND receipt IS NOT NULL")
    return first_parts.select(
        F.inline(F.array(F.from_json("receipt", _RECEIPT_SCHEMA)))
    )


def _compute_fingerprints(rows: DataFrame) -> DataFrame:
    """Compute an order-independent fingerprint of each bundle's rows."""
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    row_hash = F.xxhash64(*SESSION_ROW_TYPES, *map(F.isnull, SESSION_ROW_TYPES)).cast(
        "decimal(20, 0)"
    )
    return rows.groupBy("chamber_id").agg(
        F.concat_ws("/", F.count("*"), F.sum(row_hash)).alias("fingerprint")
    )
