"""Import a database file into Parquet tables and verify that the import is complete."""

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidwise.folders import Folder, escape_glob
from lidwise.sources.database import Database

_PROFILE_SCHEMA = """relation_name string, column_name string, column_no int, row_count bigint,
    null_count bigint, distinct_count bigint"""

# Spark expands each row once per distinct count, so wide tables are profiled in column batches.
_COLUMNS_PER_PASS = 8


def import_database(
    spark: SparkSession, path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Copy every table and view of a DuckDB file to ``<output_dir>/<name>.parquet``.

    Returns the tables keyed by name (``schema.name`` outside the main schema). Characters unsafe
    in a path are percent-encoded. Tables are staged and published only after all row counts match
    the source. Existing output is never overwritten: the import fails before anything is written.
    """
    database = Database(spark, path)
    output = Folder(spark, output_dir)
    folder_names = {
        relation: _escape_folder_name(relation.name)
        for relation in database.relations()
    }
    if existing := [name for name in folder_names.values() if output.contains(name)]:
        raise FileExistsError(f"{output.uri} already has {', '.join(existing)}")

    schemas = {}
    staging_dir = output.new_child(".import")
    try:
        for relation, name in folder_names.items():
            df, staging_path = database.scan(relation), f"{staging_dir.uri}/{name}"
            df.write.option("maxRecordsPerFile", database.rows_per_task).parquet(
                staging_path
            )
            schemas[relation] = df.schema
            database.verify_count(
                relation,
                spark.read.schema(df.schema).parquet(escape_glob(staging_path)),
            )
        for name in folder_names.values():
            staging_dir.hand_over(name, output)
    finally:
        staging_dir.remove()
    return {
        relation.name: spark.read.schema(schemas[relation]).parquet(
            escape_glob(f"{output.uri}/{name}")
        )
        for relation, name in folder_names.items()
    }


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for each table's columns, numbered from 1.

    All NaNs count as one distinct value, as do 0.0 and -0.0. Empty tables are included.
    """
    batches = [
        counts
        for name, table in tables.items()
        for counts in _profile_column_batches(name, table)
    ]
    return (
        reduce(DataFrame.union, batches)
        if batches
        else spark.createDataFrame([], _PROFILE_SCHEMA)
    )


def _profile_column_batches(name: str, table: DataFrame) -> Iterator[DataFrame]:
    fields = list(enumerate(table.schema, 1))
    renamed = table.toDF(*(f"c{position}" for position, _ in fields))
    for start in range(0, len(fields), _COLUMNS_PER_PASS):
        profiles = []
        for position, field in fields[start : start + _COLUMNS_PER_PASS]:
            value = F.col(f"c{position}")
            comparable = (
                F.to_json(value) if "map<" in field.dataType.simpleString() else value
            )
            profile = F.struct(
                F.lit(name).alias("relation_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                F.count_distinct(comparable).alias("distinct_count"),
            )
            profiles.append(profile)
        yield renamed.agg(F.array(*profiles).alias("profiles")).select(
            F.inline("profiles")
        )


def _escape_folder_name(name: str) -> str:
    """Percent-encode unsafe characters and a leading ``.`` or ``_``, which Spark treats as hidden."""
    encoded = re.sub(r"[^\w .-]", lambda match: quote(match[0], safe=""), name)
    return re.sub(r"^[._]", lambda match: f"%{ord(match[0]):X}", encoded) + ".parquet"
