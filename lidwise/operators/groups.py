"""Vectorized NumPy operations over many small groups, for fits that aggregates cannot express.

``applyInPandas`` would call Python once per group, and for closures of a hundred readings that
overhead exceeds the computation. Here each call processes all complete groups in an Arrow batch.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class Groups:
    """A batch of groups, with each group's rows stored contiguously."""

    def __init__(self, rows: pa.Table, starts: np.ndarray):
        self._rows = rows
        self.starts = starts
        self.sizes = np.diff(starts, append=rows.num_rows)

    def __getitem__(self, name: str) -> np.ndarray:
        return self._rows[name].to_numpy()

    def sum(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def max(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's value for every row in that group."""
        return np.repeat(group_values, self.sizes)

    def split(self, name: str) -> list[np.ndarray]:
        return np.split(self[name], self.starts[1:])


Solver = Callable[[Groups], dict[str, np.ndarray | list]]


def hash_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all shuffle partitions, for compute-heavy work on a small input.

    Adaptive query execution sizes tasks by their input, and would coalesce these into a few.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def map_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    solve: Solver,
    result_schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per group: its non-null ``keys`` and the output of ``solve``.

    ``result_schema`` is the DDL schema of that output. Each group is held in a single task's
    memory, so the caller must bound its size. If ``num_partitions`` is omitted, Spark chooses it.
    """
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(result_schema)])
    return (
        (
            df.repartition(num_partitions, *keys)
            if num_partitions
            else df.repartition(*keys)
        )
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(partial(_solve_partition, keys, solve), schema)
    )


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign batches sorted by ``keys`` to group boundaries. Yield rows and group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        key_arrays = [rows[name].to_numpy() for name in keys]
        boundaries = (
            np.flatnonzero(np.any([key[1:] != key[:-1] for key in key_arrays], axis=0))
            + 1
        )
        if len(boundaries):
            yield rows[: boundaries[-1]], np.append(0, boundaries[:-1])
            rows = rows[boundaries[-1] :]
        pending = rows.to_batches()
    if pending:
        yield pa.Table.from_batches(pending), np.array([0])


def _solve_partition(
    keys: list[str], solve: Solver, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, starts in iter_complete_groups(batches, keys):
        results = {name: rows[name].take(starts) for name in keys} | solve(
            Groups(rows, starts)
        )
        yield from pa.table(results).combine_chunks().to_batches()
