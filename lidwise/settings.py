"""Size limits that control how work is partitioned. They never affect a job's results.

Each one can be overridden in the Spark session, for example with
``--conf spark.lidwise.maxGroupRows=500000``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


@contextmanager
def overridden(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Width of the time blocks that each chamber's history is split into before the shuffle.
BLOCK_SECONDS = Setting("spark.lidwise.blockSeconds", 600)

# Skew threshold: a closure, plot or site with more rows than this is split across tasks.
MAX_GROUP_ROWS = Setting("spark.lidwise.maxGroupRows", 100_000)

# Target number of rows per task when sorting and grouping readings.
TASK_ROWS = Setting("spark.lidwise.taskRows", 250_000)

# A narrow table with a known row count is broadcast up to this many rows, and shuffled otherwise.
MAX_BROADCAST_ROWS = Setting("spark.lidwise.maxBroadcastRows", 1_000_000)

# A stored multi-chamber bucket is split above this size. Each batch rewrites whole buckets.
BUCKET_BYTES = Setting("spark.lidwise.bucketBytes", 8 << 20)

# Bucket split threshold for reading-level tables, which are much larger and rarely rewritten.
READING_BUCKET_BYTES = Setting("spark.lidwise.readingBucketBytes", 512 << 20)

# Rows per part of a CSV export, except the last part. Each part is written by one task.
PART_ROWS = Setting("spark.lidwise.partRows", 25_000)

# Data rows per worksheet, except the last sheet. Defaults to Excel's row limit minus the header.
SHEET_ROWS = Setting("spark.lidwise.sheetRows", 1_048_575)
