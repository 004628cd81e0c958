"""Size tasks by row count, which determines the memory used by sorts and hash tables.

Spark sizes tasks by compressed bytes, and its defaults allow millions of readings in one task.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from lidwise.scratch import materialize
from lidwise.settings import TASK_ROWS, overridden

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Spark's partition size settings, each mapped to the approximate bytes per reading at that stage.
_BYTES_PER_READING = {
    "spark.sql.files.maxPartitionBytes": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16,
}


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core."""
    return max(
        -(-row_count // TASK_ROWS.get(spark)), spark.sparkContext.defaultParallelism
    )


def limit_task_size(
    spark: SparkSession, row_count: int | None = None
) -> AbstractContextManager:
    """Limit scans and shuffles *executed* in this context to about ``TASK_ROWS`` rows per task.

    Unlike ``repartition``, this preserves map-side partial aggregation and skew join splitting.
    Pass ``row_count`` when shuffling unaggregated readings, so that the shuffle gets enough
    partitions. Stricter limits already set on the session are kept.
    """
    rows_per_task = TASK_ROWS.get(spark)
    overrides = {
        key: min(rows_per_task * bytes_per_row, _parse_byte_size(spark.conf.get(key)))
        for key, bytes_per_row in _BYTES_PER_READING.items()
    }
    if row_count is not None:
        num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        overrides[_SHUFFLE_PARTITIONS_KEY] = max(
            num_partitions, estimate_task_count(spark, row_count)
        )
    return overridden(spark, overrides)


def materialize_in_small_tasks(
    readings: DataFrame, transform: Callable[..., DataFrame], *args
) -> DataFrame:
    """Materialize ``transform(readings, *args)`` under ``limit_task_size``."""
    with limit_task_size(readings.sparkSession, readings.count()):
        return materialize(transform(readings, *args))


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``128MB``, ``16k`` or ``4096``, to a byte count."""
    text = size.strip().lower().removesuffix("b")
    number = text.rstrip("kmgtp")
    return int(number) * 1024 ** ["", *"kmgtp"].index(text[len(number) :])
