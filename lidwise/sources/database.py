"""Read the tables and views of a DuckDB file. DuckDB only scans; Spark does all the processing.

Tasks open the file read-only, so it must be mounted on every executor. Input *splits* are planned
from its catalog. A table is split into ranges of physical row ids. A row-wise view (projections,
filters, unions and joins to small tables) is split on its large driving tables: each task queries
it in a mirror of the catalog where those tables expose only that task's range. Any other view is
evaluated once, by a single task. In both cases, each row is computed by only one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lidwise.schemas import LOGGER_HEADERS
from lidwise.scratch import use_high_compression, materialize
from lidwise.sources.tables import conform_to_schema
from lidwise.sources.views import ViewTables, view_tables

try:
    import duckdb
except ImportError:
    duckdb = None

# DuckDB types that Spark supports, and fallbacks for some it doesn't. All others become strings.
_SPARK_COMPATIBLE_TYPES = {
    *(
        "boolean",
        "tinyint",
        "smallint",
        "integer",
        "bigint",
        "float",
        "double",
        "decimal",
    ),
    *("blob", "date", "timestamp", "timestamp with time zone"),
}
_FALLBACK_TYPES = {
    "utinyint": "SMALLINT",
    "usmallint": "INTEGER",
    "uinteger": "BIGINT",
    "ubigint": "DECIMAL(20, 0)",
    **dict.fromkeys(["hugeint", "uhugeint"], "DECIMAL(38, 0)"),
    **dict.fromkeys(["timestamp_s", "timestamp_ms", "timestamp_ns"], "TIMESTAMP"),
}

_CATALOG_SQL = """
    SELECT database_name, schema_name, table_name, estimated_size FROM duckdb_tables()
    UNION ALL
    SELECT database_name, schema_name, view_name, NULL FROM duckdb_views() WHERE NOT internal
    ORDER BY ALL"""
# A table is newer than the tables its foreign keys reference, so this is a safe drop order.
_TABLES_NEWEST_FIRST_SQL = """
    SELECT database_name, schema_name, table_name, 0 FROM duckdb_tables()
    WHERE database_name = current_database() ORDER BY table_oid DESC"""


@dataclass(frozen=True)
class Relation:
    """A table or view. ``row_ids`` is the row count including deleted rows, or None for a view."""

    database: str
    schema: str
    own_name: str
    row_ids: int | None

    @property
    def name(self) -> str:
        return (
            self.own_name if self.schema == "main" else f"{self.schema}.{self.own_name}"
        )

    @property
    def sql(self) -> str:
        return ".".join(map(quoted, (self.database, self.schema, self.own_name)))

    @property
    def mirrored(self) -> Relation:
        """The corresponding relation in a task's in-memory catalog mirror."""
        return replace(self, database=f"{self.database} mirror")


@dataclass(frozen=True)
class Split:
    """One task's input split: the ``source`` to read after running the ``setup`` statements."""

    source: str
    setup: Sequence[str] = ()


class Database:
    """A read-only DuckDB file, held open only while a method call or task is reading it."""

    def __init__(self, spark: SparkSession, path: str, rows_per_task: int = 1_000_000):
        if duckdb is None:
            raise ImportError("Reading a database file needs the duckdb package")
        self.spark = spark
        self.path = str(path)
        self.rows_per_task = rows_per_task

    def relations(self) -> list[Relation]:
        with _connect(self.path, "the catalog") as connection:
            return [
                Relation(*row) for row in connection.execute(_CATALOG_SQL).fetchall()
            ]

    def relation(self, name: str) -> Relation:
        """Look up a table or view by case-insensitive, optionally schema-qualified name."""
        for candidate in self.relations():
            if name.lower() in (
                candidate.name.lower(),
                f"{candidate.schema}.{candidate.own_name}".lower(),
            ):
                return candidate
        raise ValueError(
            f"Cannot read table {name} in {self.path}: there is no such table or view"
        )

    def column_types(self, relation: Relation) -> dict:
        with _connect(self.path, f"table {relation.name}") as connection:
            return _get_column_types(connection, relation)

    def splits(self, relation: Relation) -> list[Split]:
        """Plan splits covering each row exactly once: one per core, or more for large relations."""
        with _connect(self.path, f"table {relation.name}") as connection:
            if relation.row_ids is not None:
                return [
                    Split(f"({_rows(*row_range)})")
                    for row_range in self._ranges(connection, [relation])
                ]
            tables = view_tables(
                _get_view_plan(connection, relation),
                self.relations(),
                self.rows_per_task,
            )
            if not tables or not (
                mirror_sql := _build_catalog_mirror_sql(connection, relation, tables)
            ):
                return [Split(relation.sql)]
            row_ranges = self._ranges(connection, tables.driving)
            return [
                Split(
                    relation.mirrored.sql,
                    [mirror_sql, _build_mirror_view_sql(*row_range)],
                )
                for row_range in row_ranges
            ]

    def _ranges(self, connection, tables: Sequence[Relation]) -> Iterator[tuple]:
        """Yield ``(table, columns, predicate)`` for each row id range of each table."""
        total_row_ids = sum(table.row_ids for table in tables)
        rows_per_core = -(-total_row_ids // self.spark.sparkContext.defaultParallelism)
        range_size = max(1, min(self.rows_per_task, rows_per_core))
        for table in tables:
            columns = list(_get_column_types(connection, table))
            for start in range(0, max(1, table.row_ids), range_size):
                upper_bound_sql = (
                    f" AND rowid < {start + range_size}"
                    if start + range_size < table.row_ids
                    else ""
                )
                yield table, columns, f"rowid >= {start}{upper_bound_sql}"

    def scan(
        self,
        relation: Relation,
        columns: Sequence[str] | None = None,
        predicate: str = "true",
    ) -> DataFrame:
        """Read rows matching ``predicate``, a DuckDB SQL filter pushed down to skip row groups.

        Column names and order are preserved, as are types that Spark supports. Timestamps are
        truncated to microseconds. Every action rereads the file, so materialize the result.
        """
        types = self.column_types(relation)
        column_names = list(columns or types)
        casts = (
            f"{quoted(name)}::{_to_spark_compatible_type(types[name])}"
            for name in column_names
        )
        select_exprs = (f"{cast} AS c{index}" for index, cast in enumerate(casts))
        clauses = f"SELECT {', '.join(select_exprs)} WHERE {predicate}"
        with _connect(self.path, f"table {relation.name}") as connection:
            empty_table = connection.sql(
                f"FROM {relation.sql} {clauses} LIMIT 0"
            ).to_arrow_table()
        splits = self.splits(relation)
        scan_partition = partial(
            _scan_splits, self.path, relation.name, splits, clauses
        )
        schema = from_arrow_schema(empty_table.schema, prefer_timestamp_ntz=True)
        split_ids_df = self.spark.range(len(splits), numPartitions=len(splits))
        return split_ids_df.mapInArrow(scan_partition, schema).toDF(*column_names)

    def verify_count(
        self, relation: Relation, loaded_df: DataFrame, predicate: str = "true"
    ) -> None:
        """Raise ``ValueError`` if the row count of ``loaded_df`` differs from the source's."""
        count_sql = f"SELECT count(*) FROM {relation.sql} WHERE {predicate}"
        with _connect(self.path, f"table {relation.name}") as connection:
            [source_count] = connection.execute(count_sql).fetchone()
        if (loaded_count := loaded_df.count()) != source_count:
            raise ValueError(
                f"Read {loaded_count} rows of {relation.name}, but {self.path} counts {source_count}"
            )

    def readings(self, relation: Relation, predicate: str = "true") -> DataFrame:
        """Materialize the measurement columns and verify the row count.

        Evaluation is eager, so invalid values are also reported here.
        """
        accepted_names = {
            name.lower() for pair in LOGGER_HEADERS.items() for name in pair
        }
        columns = [
            name
            for name in self.column_types(relation)
            if name.lower() in accepted_names
        ]
        with use_high_compression(self.spark):
            readings_df = materialize(
                conform_to_schema(self.scan(relation, columns, predicate))
            )
        self.verify_count(relation, readings_df, predicate)
        return readings_df


def load_database_readings(
    spark: SparkSession, path: str, table_name: str, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Load the measurement columns of a table or view. The file is closed before this returns."""
    database = Database(spark, path, rows_per_task)
    return database.readings(database.relation(table_name))


def quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@contextmanager
def _connect(path: str, purpose: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Open a read-only connection in UTC, so view results don't depend on the host's time zone."""
    try:
        with duckdb.connect(path, read_only=True, config={"threads": 1}) as connection:
            yield connection.execute("SET TimeZone = 'UTC'")
    except duckdb.Error as error:
        raise ValueError(f"Cannot read {purpose} in {path}: {error}") from error


def _scan_splits(
    path: str,
    name: str,
    splits: list[Split],
    clauses: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split in (
        splits[index] for batch in batches for index in batch["id"].to_pylist()
    ):
        with _connect(path, f"table {name}") as connection:
            for statement in split.setup:
                connection.execute(statement)
            yield from connection.sql(f"FROM {split.source} {clauses}").to_arrow_reader(
                65_536
            )


def _get_column_types(connection, relation: Relation) -> dict:
    query = connection.sql(f"FROM {relation.sql}")
    return dict(zip(query.columns, query.types))


def _rows(table: Relation, columns: list[str], predicate: str) -> str:
    """Build a query filtering on physical row id. Columns are aliased so none shadows ``rowid``."""
    aliases = [f"c{index}" for index in range(len(columns))]
    select_exprs = (
        f"{alias} AS {quoted(name)}" for alias, name in zip(aliases, columns)
    )
    return f"SELECT {', '.join(select_exprs)} FROM {table.sql} AS t({', '.join(aliases)}) WHERE {predicate}"


def _build_mirror_view_sql(table: Relation, columns: list[str], predicate: str) -> str:
    return f"CREATE OR REPLACE VIEW {table.mirrored.sql} AS {_rows(table, columns, predicate)}"


def _build_catalog_mirror_sql(
    connection, view: Relation, tables: ViewTables
) -> str | None:
    """Build SQL that mirrors the catalog in memory, with the driving tables initially empty.

    Return None if the view cannot be queried in the mirror, or still returns rows there.
    """
    mirror_name = quoted(view.mirrored.database)
    predicates = dict.fromkeys(tables.driving, "false") | dict.fromkeys(
        tables.looked_up, "true"
    )
    view_statements = [
        _build_mirror_view_sql(t, list(_get_column_types(connection, t)), predicate)
        for t, predicate in predicates.items()
    ]
    copy_schema_sql = f"""ATTACH OR REPLACE ':memory:' AS {mirror_name} (READ_WRITE); USE {mirror_name};
        COPY FROM DATABASE {quoted(view.database)} TO {mirror_name} (SCHEMA)"""
    try:
        copied_tables = (
            connection.execute(copy_schema_sql)
            .execute(_TABLES_NEWEST_FIRST_SQL)
            .fetchall()
        )
        drop_statements = [f"DROP TABLE {Relation(*row).sql}" for row in copied_tables]
        connection.execute("; ".join(drop_statements + view_statements))
        if connection.execute(f"SELECT 1 FROM {view.mirrored.sql} LIMIT 1").fetchone():
            return None
    except duckdb.Error:
        return None
    return "; ".join([copy_schema_sql, *drop_statements, *view_statements])


def _get_view_plan(connection, view: Relation) -> dict:
    """Return DuckDB's unoptimized query plan for a view."""
    connection.execute("PRAGMA disable_optimizer")
    [plan] = json.loads(
        connection.execute(f"EXPLAIN (FORMAT JSON) FROM {view.sql}").fetchone()[1]
    )
    connection.execute("PRAGMA enable_optimizer")
    return plan


def _to_spark_compatible_type(data_type) -> str:
    """Return a Spark-compatible DuckDB type that can represent values of ``data_type``."""
    if data_type.id in ("list", "array"):
        return f"{_to_spark_compatible_type(data_type.children[0][1])}[]"
    if data_type.id == "map":
        return f"MAP({', '.join(_to_spark_compatible_type(child) for _, child in data_type.children)})"
    if data_type.id == "struct":
        fields = (
            f"{quoted(name)} {_to_spark_compatible_type(child)}"
            for name, child in data_type.children
        )
        return f"STRUCT({', '.join(fields)})"
    return (
        str(data_type)
        if data_type.id in _SPARK_COMPATIBLE_TYPES
        else _FALLBACK_TYPES.get(data_type.id, "VARCHAR")
    )
