"""Chamber hash buckets that split as they grow, so a batch touches only a small part of a table.

A chamber's hash defines a path through a binary tree whose root is node 1, and in which node ``n``
has children ``2n`` and ``2n + 1``. Its bucket is the first unsplit node on that path. Each period,
such as a day, has its own tree, and a partition key such as ``2024-06-01_5`` identifies one node.
Splitting a bucket does not move rows in any other bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TREE_DEPTH = 32


@dataclass(frozen=True)
class ChamberBuckets:
    """A bucket layout: SQL expressions for ``period`` and ``chamber``, and ``split`` node keys."""

    period: str
    chamber: str
    split: frozenset[str]

    @staticmethod
    def around(period: str, chamber: str, bucket_keys: Iterable[str]) -> ChamberBuckets:
        """Rebuild the layout from existing ``bucket_keys``. No other metadata is needed."""
        ancestor_keys = (
            f"{prefix}{separator}{int(node) >> levels_up}"
            for prefix, separator, node in (key.rpartition("_") for key in bucket_keys)
            for levels_up in range(1, int(node).bit_length())
        )
        return ChamberBuckets(period, chamber, frozenset(ancestor_keys))

    @property
    def _path(self) -> str:
        return f"{1 << _TREE_DEPTH} + pmod(xxhash64(CAST({self.chamber} AS BIGINT)), {1 << _TREE_DEPTH})"

    def key(self) -> Column:
        """Return a column expression for each row's bucket key."""
        split_keys_by_depth = defaultdict(list)
        for key in sorted(self.split):
            split_keys_by_depth[int(key.rpartition("_")[2]).bit_length() - 1].append(
                repr(key)
            )
        node_exprs = [
            _node_key_sql(self.period, self._path, _TREE_DEPTH - n)
            for n in range(len(split_keys_by_depth) + 1)
        ]
        unsplit_node_exprs = (
            f"IF({node} IN ({', '.join(split_keys_by_depth[depth])}), NULL, {node})"
            for depth, node in enumerate(node_exprs[:-1])
        )
        return F.coalesce(*map(F.expr, [*unsplit_node_exprs, node_exprs[-1]]))

    def refined(self, df: DataFrame, max_rows: int) -> ChamberBuckets:
        """Split buckets until each has at most ``max_rows`` rows of ``df``, or a single chamber.

        For each tree level, at most one key per ``max_rows`` rows is collected to the driver.
        """
        oversized_nodes_df = (
            df.groupBy(
                F.expr(self.period).alias("period"), F.expr(self._path).alias("path")
            )
            .agg(F.count("*").alias("rows"))
            .withColumn("steps", F.explode(F.sequence(F.lit(1), F.lit(_TREE_DEPTH))))
            .groupBy(F.expr(_node_key_sql("period", "path", "steps")).alias("key"))
            .agg(F.sum("rows").alias("rows"), F.count("*").alias("chambers"))
            .filter((F.col("rows") > max_rows) & (F.col("chambers") > 1))
        )
        return replace(
            self, split=self.split | {row.key for row in oversized_nodes_df.collect()}
        )


def _node_key_sql(period_expr: str, path_expr: str, levels_up: int | str) -> str:
    return f"concat_ws('_', string({period_expr}), string(shiftright({path_expr}, {levels_up})))"
