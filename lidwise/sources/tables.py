"""Load tables and conform them to their declared schemas."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampType

from lidwise.functions.clock import from_micros
from lidwise.operators.closures import Closures
from lidwise.schemas import LOGGER_HEADERS, MEASUREMENT_TYPES, TABLE_TYPES

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d(:\d\d(\.\d{1,9})?)?"
_NAIVE_TIMESTAMP_PATTERN = rf"\A{_DATE}({_TIME})?\z"
_ZONED_TIMESTAMP_PATTERN = rf"\A{_DATE}{_TIME}(Z|[+-]\d\d(:?\d\d)?)\z"


def conform_to_schema(
    df: DataFrame, column_types: dict[str, str] = MEASUREMENT_TYPES
) -> DataFrame:
    """Select and cast the declared columns, by default the eleven measurement columns.

    Names are case-insensitive, and logger headers are accepted as aliases. Timestamps may be ISO
    strings, and ids may be integer-valued floats. Zoned timestamps and strings with an offset are
    converted to UTC; naive ones are unchanged. A missing column raises ``ValueError``. A malformed
    timestamp or fractional id fails the job that evaluates it, with the value in the error message.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}
    source_fields = {
        name: fields_by_name.get(name)
        or fields_by_name.get(LOGGER_HEADERS.get(name, name).lower())
        for name in column_types
    }
    if missing := [name for name, field in source_fields.items() if field is None]:
        raise ValueError(
            f"Missing columns: {', '.join(missing)}; found {', '.join(df.columns)}"
        )
    return df.select(
        *(
            _cast_column(field, name, column_types[name])
            for name, field in source_fields.items()
        )
    )


def _cast_column(field: StructField, name: str, target_type: str) -> Column | str:
    if field.name == name and field.dataType.simpleString() == target_type:
        return name
    value = F.col(field.name)
    if target_type == "timestamp_ntz" and isinstance(field.dataType, TimestampType):
        return _to_utc_ntz(value).alias(name)
    if target_type == "timestamp_ntz" and isinstance(field.dataType, StringType):
        converted = F.when(
            value.rlike(_NAIVE_TIMESTAMP_PATTERN), value.try_cast(target_type)
        )
        error_prefix = "Malformed time"
        converted = converted.when(
            value.rlike(_ZONED_TIMESTAMP_PATTERN),
            _to_utc_ntz(value.try_cast("timestamp_ltz")),
        )
    elif target_type == "bigint" and not isinstance(field.dataType, IntegralType):
        decimal_value = value.try_cast("decimal(38, 18)")
        converted = F.when(decimal_value % 1 == 0, decimal_value.try_cast(target_type))
        error_prefix = "Not a whole number"
    else:
        return value.cast(target_type).alias(name)
    error_expr = F.raise_error(
        F.concat(F.lit(f"{error_prefix} in {name}: "), value.cast("string"))
    )
    return F.when(value.isNotNull(), F.coalesce(converted, error_expr)).alias(name)


def _to_utc_ntz(timestamp: Column) -> Column:
    return from_micros(F.unix_micros(timestamp))


def load_readings(
    spark: SparkSession, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Load the measurement columns from any Spark data source."""
    return conform_to_schema(spark.read.load(path, format=file_format, **options))


class Trial:
    """The tables of a field trial, stored in one folder as ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return conform_to_schema(self.as_stored(name), TABLE_TYPES[name])

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    @cached_property
    def measurements(self) -> DataFrame:
        """The readings without their load timestamp."""
        return load_readings(self.spark, self._path("readings"))

    @cached_property
    def closures(self) -> Closures:
        return Closures(self.measurements)

    @cached_property
    def chambers(self) -> DataFrame:
        return self.table("chambers")

    @cached_property
    def plots(self) -> DataFrame:
        return self.table("plots")

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
