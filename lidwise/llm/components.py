"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.scratch import materialize


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to its ``root``, the smallest node in its component.

    ``adjacency`` has a bigint ``node`` and an array of ``neighbours``; a node may span many rows.
    Tasks first reduce their edges to spanning forests to avoid shuffling every edge of a dense
    subgraph. Large-star and small-star steps (Kiveris et al., 2014) then alternate until the graph
    is a star forest. Each step aggregates a minimum and joins it back instead of collecting a
    node's neighbours.
    """
    forests = adjacency.mapInArrow(_build_spanning_forests, "high bigint, low bigint")
    edges = materialize(forests.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.selectExpr("low AS node", "low AS root").distinct()
    return edges.selectExpr("high AS node", "low AS root").unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    joined = _with_min_neighbour(edges, "low")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _with_min_neighbour(edges, "high")
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add the ``smallest`` lower neighbour of each edge's ``endpoint``, or null if it has none."""
    # Spark splits a skewed join key only if both sides come directly from a shuffle. The minima are
    # already partitioned by node, so join on the node's bitwise complement to force a shuffle.
    minima = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    minima = minima.select(F.bitwise_not("high").alias("complement"), "smallest").hint(
        "merge"
    )
    return edges.withColumn("complement", F.bitwise_not(endpoint)).join(
        minima, "complement", "left"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1").alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbours = batch["neighbours"]
        sources = batch["node"].to_numpy()[
            pc.list_parent_indices(neighbours).to_numpy()
        ]
        nodes, edges = np.unique(
            [sources, neighbours.flatten().to_numpy()], return_inverse=True
        )
        edges = edges.reshape(2, -1)
        root = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        has_parent = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"high": nodes[has_parent], "low": nodes[root[has_parent]]}
        )
