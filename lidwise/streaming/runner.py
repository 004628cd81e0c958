"""Start a stream that applies each micro-batch to a store exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lidwise.schemas import TABLE_TYPES, to_ddl
from lidwise.sinks.store import BatchStep, Store


def read_parquet_stream(
    spark: SparkSession, path: str, table: str = "readings", **options: str | int
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(to_ddl(TABLE_TYPES[table]))
        .options(**options)
        .parquet(path)
    )


def start_stream(
    name: str,
    step: BatchStep,
    stream_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``step`` on each micro-batch, at a trigger interval such as ``"1 minute"``.

    Without ``interval``, the query processes the available data and stops; a restart resumes from
    the checkpoint. Spark replays a batch after a failure, and the store skips it if it was already
    committed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply_batch(name, batch_id, step, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.folder.uri}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
