"""Versioned Parquet tables with atomic updates.

Every write goes to a new folder. An update is committed by publishing a numbered JSON manifest that
lists each table's current folders, so a job that fails midway has no visible effect and readers get
snapshot isolation. Versions are never deleted. Only one job may write at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidwise.folders import Folder, escape_glob
from lidwise.schemas import READING_KEY, to_ddl
from lidwise.scratch import scratch_scope
from lidwise.settings import BUCKET_BYTES, READING_BUCKET_BYTES
from lidwise.sinks.buckets import ChamberBuckets

# Compact a partition's small folders once appends push its folder count above this limit.
_MAX_FOLDERS = 8

PartitionKeys = Collection[date | int | str]


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that computes it.

    With ``by_chamber``, each partition is subdivided into size-bounded hash buckets. For a table
    without chambers, set ``chamber`` to another integer key that co-locates related rows.
    """

    column: str
    expression: str
    by_chamber: bool = False
    chamber: str = "chamber_id"

    def key(self, paths: Collection[str]) -> Column:
        """Return the partition key expression for a table stored in ``paths``."""
        return self.buckets(paths).key() if self.by_chamber else F.expr(self.expression)

    def buckets(self, paths: Collection[str]) -> ChamberBuckets:
        return ChamberBuckets.around(
            self.expression, self.chamber, map(_parse_partition_key, paths)
        )

    def and_chamber_bucket(self) -> Partitioning:
        return Partitioning(f"{self.column}_bucket", self.expression, by_chamber=True)


BY_CHAMBER_BUCKET = Partitioning("bucket", "NULL", by_chamber=True)
BY_READING_DATE = Partitioning("reading_date", "CAST(reading_time AS DATE)")
BY_READING_MONTH = Partitioning(
    "reading_month", "trunc(CAST(reading_time AS DATE), 'month')"
)
BY_START_MONTH = Partitioning(
    "start_month", "trunc(CAST(active_start AS DATE), 'month')"
)


@dataclass(frozen=True)
class Table:
    """A stored table's schema and layout. Each file in a partition is sorted by ``sort_by``.

    Tables with ``holds_readings`` set are append-heavy and use larger chamber buckets.
    """

    name: str
    types: dict[str, str]
    partitioning: Partitioning | None = None
    sort_by: Sequence[str] = ()
    holds_readings: bool = False

    @staticmethod
    def from_dict(metadata: dict) -> Table:
        partitioning = metadata["partitioning"] and Partitioning(
            **metadata["partitioning"]
        )
        return Table(**metadata | {"partitioning": partitioning})


def define_readings_table(name: str, types: dict[str, str]) -> Table:
    """Define a readings table partitioned so a batch reads only its dates and chamber buckets."""
    partitioning = BY_READING_DATE.and_chamber_bucket()
    return Table(name, types, partitioning, READING_KEY, holds_readings=True)


class Store:
    """A folder of tables whose updates are committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._versions = self.folder / "_versions"
        self._version = {"number": 0, "batches": {}, "tables": {}, "paths": {}}

    def tables(self) -> dict[str, Table]:
        """Return the committed table definitions, keyed by name."""
        return {
            name: Table.from_dict(metadata)
            for name, metadata in self._latest()["tables"].items()
        }

    def read(self, table: Table, keys: PartitionKeys | None = None) -> DataFrame:
        """Read the latest snapshot of a table or the given partitions. Empty if never written."""
        paths = self._latest()["paths"].get(table.name, [])
        if keys is not None:
            paths = _filter_paths_by_partition(paths, keys)
        return _read_parquet_paths(self.spark, self.folder, table, paths)

    def keys(self, table: Table) -> list[str]:
        """Return the table's partition keys, sorted."""
        return sorted(
            set(map(_parse_partition_key, self._latest()["paths"].get(table.name, [])))
        )

    def touched(self, table: Table, df: DataFrame) -> PartitionKeys:
        """Return the partitions affected by ``df``: at most one per day and chamber bucket.

        If the table's partitioning has changed, return all stored partitions, since the rows could
        belong to any of them.
        """
        manifest = self._latest()
        if _has_partitioning_changed(table, manifest["tables"]) and self.keys(table):
            return self.keys(table)
        key_expr = table.partitioning.key(manifest["paths"].get(table.name, []))
        return df.select(F.collect_set(key_expr)).first()[0]

    @contextmanager
    def update(self) -> Iterator[StagedUpdate]:
        """Stage writes to any of the tables and commit them atomically if all succeed."""
        manifest = deepcopy(self._latest())
        manifest["number"] += 1
        yield StagedUpdate(
            self.folder, manifest["tables"], manifest["paths"], manifest["batches"]
        )
        self._versions.publish_text(
            _version_file_name(manifest["number"]), json.dumps(manifest)
        )

    def apply_batch(
        self, source: str, batch_id: int, step: BatchStep, batch_df: DataFrame
    ) -> None:
        """Run ``step`` atomically, unless this or a later ``source`` batch is already committed."""
        if batch_id > self._latest()["batches"].get(source, -1):
            with scratch_scope(), self.update() as update:
                step(self, update, batch_df)
                update.batches[source] = batch_id

    def compact(self, table: Table, keys: PartitionKeys | None = None) -> None:
        """Rewrite a table or the given partitions to merge the small files left by appends."""
        with self.update() as update:
            update.replace(table, self.read(table, keys), keys)

    def live_paths(self) -> list[str]:
        """Return the folders in use. Others can be deleted once their readers have finished."""
        return sorted(
            path for paths in self._latest()["paths"].values() for path in paths
        )

    def _latest(self) -> dict:
        """Return the latest manifest.

        Version numbers are contiguous, so an exponential search avoids a directory listing.
        """
        version, step = self._version["number"], 1
        while step:
            if self._versions.contains(_version_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._version["number"]:
            self._version = json.loads(
                self._versions.read_text(_version_file_name(version))
            )
        return self._version


@dataclass
class StagedUpdate:
    """Uncommitted writes. Reads from the store return the previous snapshot until the commit."""

    folder: Folder
    tables: dict[str, dict]
    paths: dict[str, list[str]]
    batches: dict[str, int]

    def append(self, table: Table, df: DataFrame) -> None:
        """Add ``rows``. A table that was stored with other partitions is rewritten first."""
        if _has_partitioning_changed(table, self.tables):
            existing_df = _read_parquet_paths(
                df.sparkSession, self.folder, table, self.paths[table.name]
            )
            self.replace(table, existing_df)
        self.replace(table, df, keys=())

    def replace(
        self, table: Table, df: DataFrame, keys: PartitionKeys | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        spark = df.sparkSession
        paths = self.paths.get(table.name, [])
        replaced_paths = set(
            paths if keys is None else _filter_paths_by_partition(paths, keys)
        )
        is_full_rewrite = keys is None or _has_partitioning_changed(table, self.tables)
        if is_full_rewrite and len(replaced_paths) < len(paths):
            raise ValueError(
                f"{table.name} has other partitions; rewrite it with Store.compact"
            )
        self.tables[table.name] = asdict(table)
        key_expr = table.partitioning and table.partitioning.key(
            [] if is_full_rewrite else paths
        )
        affected_keys = set(
            map(_parse_partition_key, self._swap(table, replaced_paths, df, key_expr))
        )
        if paths_to_compact := self._crowded(
            _filter_paths_by_partition(self.paths[table.name], affected_keys)
        ):
            self._swap(
                table,
                paths_to_compact,
                _read_parquet_paths(spark, self.folder, table, paths_to_compact),
                key_expr,
            )
        if table.partitioning and table.partitioning.by_chamber:
            self._split_full_buckets(spark, table, affected_keys)

    def _swap(
        self, table: Table, old_paths: set[str], df: DataFrame, key_expr: Column | None
    ) -> list[str]:
        """Write ``df`` to new folders that replace ``old_paths``, and return the new paths."""
        new_paths = self._write(table, df, key_expr)
        retained_paths = [
            path for path in self.paths.get(table.name, []) if path not in old_paths
        ]
        self.paths[table.name] = retained_paths + new_paths
        return new_paths

    def _split_full_buckets(
        self, spark: SparkSession, table: Table, affected_keys: PartitionKeys
    ) -> None:
        """Split affected buckets over the size limit into buckets of at most half the limit."""
        max_bytes = (
            READING_BUCKET_BYTES if table.holds_readings else BUCKET_BYTES
        ).get(spark)
        paths = self.paths[table.name]
        bucket_sizes = Counter()
        for path in _filter_paths_by_partition(paths, affected_keys):
            bucket_sizes[_parse_partition_key(path)] += (self.folder / path).size()
        oversized_buckets = {
            key: size for key, size in bucket_sizes.items() if size > max_bytes
        }
        if not oversized_buckets:
            return
        oversized_df = _read_parquet_paths(
            spark,
            self.folder,
            table,
            _filter_paths_by_partition(paths, oversized_buckets),
        )
        max_rows = max(
            1, oversized_df.count() * max_bytes // (2 * sum(oversized_buckets.values()))
        )
        new_layout = table.partitioning.buckets(paths).refined(oversized_df, max_rows)
        if paths_to_split := set(_filter_paths_by_partition(paths, new_layout.split)):
            self._swap(
                table,
                paths_to_split,
                _read_parquet_paths(spark, self.folder, table, paths_to_split),
                new_layout.key(),
            )

    def _crowded(self, paths: list[str]) -> set[str]:
        """Select the folders to compact in partitions with more than ``_MAX_FOLDERS`` folders.

        Take the first folder that is no larger than all later ones combined, and all that follow.
        A row is then rewritten only when its folder at least doubles, and the remaining folders
        decrease geometrically in size, so their count is logarithmic in the partition's size.
        """
        paths_to_compact = set()
        for _, partition_paths in groupby(
            sorted(paths, key=_parse_partition_key), _parse_partition_key
        ):
            folders = list(partition_paths)
            if len(folders) > _MAX_FOLDERS:
                sizes = [(self.folder / path).size() for path in folders]
                start_indices = (
                    i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
                )
                paths_to_compact.update(folders[next(start_indices, len(folders)) :])
        return paths_to_compact

    def _write(self, table: Table, df: DataFrame, key_expr: Column | None) -> list[str]:
        target = (self.folder / table.name).new_child("write")
        relative_path = target.uri.removeprefix(f"{self.folder.uri}/")
        df = df.selectExpr(
            *(f"CAST({name} AS {data_type})" for name, data_type in table.types.items())
        )
        # Rebalance so a small table or partition gets one file and a large one uses many tasks.
        if table.partitioning is None:
            df.hint("rebalance").write.mode("append").parquet(target.uri)
            if not _read_parquet_paths(
                df.sparkSession, self.folder, table, [relative_path]
            ).isEmpty():
                return [relative_path]
            target.remove()
            return []
        partition_column = table.partitioning.column
        (
            df.withColumn(partition_column, key_expr)
            .hint("rebalance", partition_column)
            .sortWithinPartitions(partition_column, *table.sort_by)
            .write.mode("append")
            .parquet(target.uri, partitionBy=partition_column)
        )
        new_paths = [
            f"{relative_path}/{name}"
            for name in target.names()
            if name.startswith(f"{partition_column}=")
        ]
        if not new_paths:
            target.remove()
        return new_paths


BatchStep = Callable[[Store, StagedUpdate, DataFrame], None]


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _has_partitioning_changed(table: Table, stored_tables: dict[str, dict]) -> bool:
    """Whether the table was last written with other partitions than it has now."""
    metadata = stored_tables.get(table.name)
    return (
        metadata is not None
        and Table.from_dict(metadata).partitioning != table.partitioning
    )


def _read_parquet_paths(
    spark: SparkSession, folder: Folder, table: Table, paths: Collection[str]
) -> DataFrame:
    reader = spark.read.schema(to_ddl(table.types))
    return reader.parquet(*(escape_glob(f"{folder.uri}/{path}") for path in paths))


def _parse_partition_key(path: str) -> str:
    """Return the partition key in a folder path, or an empty string for an unpartitioned table."""
    return path.partition("=")[2]


def _filter_paths_by_partition(paths: list[str], keys: PartitionKeys) -> list[str]:
    selected_keys = set(map(str, keys))
    return [path for path in paths if _parse_partition_key(path) in selected_keys]
