"""Look up one chamber's readings in a time range without a full scan.

Predicates are pushed down in the source's storage types, so it can prune partitions and skip row
groups using their statistics. The exact range filter is applied after casting to the schema.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from lidwise.functions.clock import clock_time, to_micros
from lidwise.operators.series import LongSeries, RunningAggregate
from lidwise.schemas import LOGGER_HEADERS, MEASUREMENT_COLUMNS, READING_KEY
from lidwise.scratch import materialize
from lidwise.sinks.store import BY_READING_DATE, Store, Table
from lidwise.sources.database import Database, quoted
from lidwise.sources.tables import conform_to_schema


@dataclass(frozen=True)
class Lookup:
    """A lookup by chamber and inclusive time range. Timezone-aware bounds are converted to UTC.

    Every source returns the measurement columns in time order. ``time_rank`` is one more than the
    number of earlier rows. Duplicate readings are preserved, and a reversed range returns no rows.
    """

    chamber_id: int
    from_time: datetime
    to_time: datetime

    def in_table(self, raw_df: DataFrame) -> DataFrame:
        """Query a table before ``conform_to_schema``. It may be partitioned by ``reading_date``."""
        for field in raw_df.schema:
            raw_df = raw_df.filter(self._rough_filter(field.name, field.dataType))
        return self._in_order(materialize(self._exactly(conform_to_schema(raw_df))))

    def in_store(self, store: Store, table: Table) -> DataFrame:
        """Query a store table. If partitioned by date, other dates and buckets are not listed."""
        table = store.tables().get(table.name, table)
        if (
            not table.partitioning
            or table.partitioning.expression != BY_READING_DATE.expression
        ):
            return self.in_table(store.read(table))
        start, end = (str(time.date()) for time in self._times)
        days = {key.partition("_")[0] for key in store.keys(table)}
        keys = [day for day in days if start <= day <= end]
        if keys and table.partitioning.by_chamber:
            lookup_df = store.spark.range(1).select(
                F.lit(self.chamber_id), F.explode(F.lit(keys))
            )
            keys = store.touched(table, lookup_df.toDF("chamber_id", "reading_time"))
        return self.in_table(store.read(table, keys))

    def in_database(self, spark: SparkSession, path: str, table: str) -> DataFrame:
        """Query a table or view in a DuckDB file."""
        database = Database(spark, path)
        relation = database.relation(table)
        dtypes = database.column_types(relation)
        predicate = " AND ".join(
            self._rough_sql(name, dtype.id) for name, dtype in dtypes.items()
        )
        return self._in_order(self._exactly(database.readings(relation, predicate)))

    @property
    def _times(self) -> list[datetime]:
        return [
            time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time
            for time in (self.from_time, self.to_time)
        ]

    @property
    def _text_bounds(self) -> tuple[str, str]:
        """Lexicographic bounds covering every ISO timestamp in the range, at any UTC offset."""
        (start, end), day = (time.date() for time in self._times), timedelta(days=1)
        return (
            str(max(start, date.min + day) - day),
            f"{min(end, date.max - day) + day}~",
        )

    def _rough_filter(self, name: str, dtype) -> Column:
        if _matches_measurement(name, "chamber_id") and isinstance(dtype, NumericType):
            return F.col(name) == self.chamber_id
        if _matches_measurement(name, "reading_time") and isinstance(dtype, StringType):
            return F.col(name).between(*self._text_bounds)
        if _matches_measurement(name, "reading_time") and isinstance(
            dtype, TimestampType
        ):
            bounds = (
                F.timestamp_micros(to_micros(clock_time(time))) for time in self._times
            )
            return F.col(name).between(*bounds)
        if name == BY_READING_DATE.column:
            return F.col(name).cast("string").between(*self._text_bounds)
        return F.lit(True)

    def _rough_sql(self, name: str, dtype: str) -> str:
        column, (start, end) = quoted(name), self._times
        if _matches_measurement(name, "chamber_id"):
            numeric_id = (
                f"TRY_CAST({column} AS DOUBLE)"
                if dtype in ("varchar", "enum")
                else column
            )
            return f"{numeric_id} = {int(self.chamber_id)}"
        if not _matches_measurement(name, "reading_time"):
            return "true"
        if dtype in ("timestamp", "timestamp with time zone"):
            return f"{column} BETWEEN '{start}' AND '{end}'"
        if dtype.startswith("timestamp"):
            return f"{column}::TIMESTAMP BETWEEN '{start}' AND '{end}'"
        return "{}::VARCHAR BETWEEN '{}' AND '{}'".format(column, *self._text_bounds)

    def _exactly(self, readings: DataFrame) -> DataFrame:
        in_range = F.col("reading_time").between(*map(clock_time, self._times))
        return readings.filter((F.col("chamber_id") == self.chamber_id) & in_range)

    @staticmethod
    def _in_order(readings: DataFrame) -> DataFrame:
        """Rank and sort by time, using per-block running counts to avoid a single-task window."""
        counts = readings.groupBy(*READING_KEY).count()
        series = LongSeries(["chamber_id"], "reading_time")
        running_counts = series.with_running(
            counts, so_far=RunningAggregate(F.sum, "count")
        )
        ranked = readings.join(running_counts, READING_KEY)
        return ranked.selectExpr(
            *MEASUREMENT_COLUMNS, "so_far - count + 1 AS time_rank"
        ).sort("time_rank")


def get_latest_request(requests: DataFrame) -> Lookup:
    """Return the highest-ID request with a chamber and a valid range, or an empty-range lookup."""
    valid = requests.filter("chamber_id IS NOT NULL AND from_time < to_time")
    latest = (
        valid.orderBy(F.desc("request_id"))
        .limit(1)
        .drop("request_id")
        .toArrow()
        .to_pylist()
    )
    return Lookup(**latest[0]) if latest else Lookup(0, datetime.max, datetime.min)


def _matches_measurement(column: str, measurement: str) -> bool:
    return column.lower() in (measurement, LOGGER_HEADERS[measurement].lower())
