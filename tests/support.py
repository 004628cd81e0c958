"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lidwise.plans.statements import build_sql_statement
from lidwise.schemas import TABLE_TYPES, VALUE_COLUMNS, to_ddl

NAN, INF = math.nan, math.inf
START = datetime(2024, 6, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def second_of(time: datetime) -> float:
    return (time - START).total_seconds()


def make_reading(
    seconds: float | None, status: float | None, chamber: int | None = 1, **values
) -> dict:
    """Build a reading timestamped ``seconds`` after ``START``. Value columns default to 1."""
    base_fields = {
        "reading_time": time_at(seconds),
        "chamber_id": chamber,
        "chamber_status": status,
    }
    return (
        dict.fromkeys(VALUE_COLUMNS, 1.0)
        | {"loaded_at": time_at(seconds or 0)}
        | base_fields
        | values
    )


def make_readings_per_second(
    statuses: list[float | None], chamber: int = 1
) -> list[dict]:
    return [
        make_reading(second, status, chamber) for second, status in enumerate(statuses)
    ]


def make_two_chamber_readings() -> list[dict]:
    """Build one reading per second for two chambers, with CH4 set to 2000 plus the elapsed seconds.

    Chamber 1 is active at 10-14 and 25-28 of 40 seconds; chamber 2 at 0-2, 8 and 17-19 of 20.
    """
    statuses = {
        1: "0000000000111220000000000111100000000000",
        2: "11100000100000000111",
    }
    return [
        make_reading(second, int(status), chamber, ch4=2000.0 + second)
        for chamber, digits in statuses.items()
        for second, status in enumerate(digits)
    ]


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_TYPES[table].items()
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(
    spark: SparkSession, rows: list[dict], table: str = "readings"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), to_ddl(TABLE_TYPES[table])
    )


def write_trial(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table of a trial as Parquet. Omitted tables are written empty."""
    for name in TABLE_TYPES:
        arrow_table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(
            arrow_table, data_dir / f"{name}.parquet", write_statistics=False
        )
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_file(name: str, data_dir: str | Path) -> pa.Table:
    """Run one of the library's ``.sql`` files in DuckDB and return the result."""
    return run_sql(build_sql_statement(name), data_dir)


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a relative tolerance."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    left, right = (
        [(field.name, _type_name(field.type)) for field in t.schema] for t in tables
    )
    assert left == right
    left, right = (sorted(t.to_pylist(), key=_sort_key) for t in tables)
    for row, expected_row in zip(left, right):
        assert all(_close(row[name], expected_row[name], tolerance) for name in row), (
            row,
            expected_row,
        )
    assert len(left) == len(right)


def _type_name(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def _sort_key(row: dict) -> tuple:
    """Build a sort key with exact columns first, so floating-point noise cannot reorder rows."""
    exact = [
        str(value) for value in row.values() if not isinstance(value, float | list)
    ]
    inexact = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else ""
        for value in row.values()
    ]
    return exact, inexact


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-9
        )
    return actual == expected
