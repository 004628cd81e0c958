"""Exact top-k inner product search using a pivot-based distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, and the index is sorted by
this key (iDistance; Jagadish et al., 2005). Any contiguous range of a pivot's vectors forms an
*annulus*. The triangle inequality gives a lower bound on a query's distance to any vector in an
annulus, and therefore an upper bound on its score.

The index is partitioned into *sections* that fit in task memory. A query probes its nearest section
first, then further sections in rounds, and stops when no remaining annulus could reach its k-th
score. Each task searches the narrower annuli within its section in the same way. Queries are
shuffled to sections, so their number is unlimited, and each round shuffles about as many query rows
as the index has vectors. Vectors have integer components, so scores and ties are exact.

A heavily duplicated vector becomes a pivot itself. Its duplicates are then sorted by id at
distance 0, where the bound equals their score, so a query terminates after the first few. A hot
section that receives too many queries at once is replicated across several tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lidwise.folders import escape_glob
from lidwise.functions import ColumnOrName
from lidwise.llm.corpus import bounded_sample, get_shuffle_partitions
from lidwise.operators.numbering import number_rows
from lidwise.scratch import materialize
from lidwise.settings import MAX_GROUP_ROWS

# Limits the size of the section directory, which is sent to every task.
MAX_SECTIONS = 2_000_000

_NO_SCORE = -(2**63) + 1
# A query's current k-th best score and the corresponding vector id.
_THRESHOLD_COLUMNS = ("floor", "floor_id")
_ANNULUS_ROWS = 512
_LLOYD_STEPS = 5
# Approximate limit on the number of elements in a query-by-annulus array.
_MAX_BATCH_CELLS = 1 << 20

Batches = Iterator[pa.RecordBatch]


def quantise(vector: ColumnOrName, scale: float = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is not finite."""

    def quantise_component(value: Column) -> Column:
        value = value.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    return F.transform(vector, quantise_component)


@dataclass(frozen=True)
class Annuli:
    """Per-annulus statistics: ``pivot``, both radii, maximum norm (``longest``) and minimum id."""

    pivots: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray
    first_id: np.ndarray

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a distance for ordering probes and a score upper bound, per query and annulus."""
        pivot_ids, inverse = np.unique(self.pivot, return_inverse=True)
        query_norms = _l2_norms(queries)[:, None]
        pivot_norms = _l2_norms(self.pivots[pivot_ids])[inverse]
        products = _inner_products(queries, self.pivots[pivot_ids])[:, inverse].astype(
            float
        )
        distances = np.sqrt(
            np.maximum(query_norms**2 + pivot_norms**2 - 2 * products, 0)
        )
        # Well above the rounding error of a distance, so the bounds stay conservative.
        tolerance = 1e-6 * (query_norms + pivot_norms + self.longest)
        min_distances = np.maximum(
            np.maximum(distances - self.outer, self.inner - distances) - tolerance, 0
        )
        distance_bound = (
            query_norms**2 + (self.longest + tolerance) ** 2 - min_distances**2
        ) / 2
        radius_bound = (
            products + 1e-15 * np.abs(products) + (1 + 1e-6) * query_norms * self.outer
        )
        return distances + min_distances, np.floor(
            np.minimum(distance_bound, radius_bound)
        )


@dataclass(frozen=True)
class PivotIndex:
    """An index of materialized ``rows`` in key order, with a ``directory`` of annuli by section."""

    rows: DataFrame
    size: int
    directory: Annuli
    section_starts: np.ndarray

    def search(self, queries: DataFrame, k: int, skip_own: bool = True) -> DataFrame:
        """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``queries`` follows the same input rules as the indexed table. Ties are broken by ascending
        ``vec_id``, and all candidates are returned if there are fewer than ``k``. ``skip_own``
        excludes vectors with the same id as the query. Query rows are processed independently, so
        duplicate queries produce duplicate results.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        valid_queries = materialize(
            _filter_valid_vectors(queries).withColumn(
                "query", F.monotonically_increasing_id()
            )
        )
        probes_per_round = max(2, self.size // max(1, valid_queries.count()))
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        top_k = valid_queries.filter("false").selectExpr(
            "query", "0L AS query_id", "vec_id", "0L AS score"
        )
        top_k = top_k.withColumn("rank", F.lit(0))
        active = valid_queries.filter(F.lit(self.size > 0)).withColumn(
            "cursor", F.lit(0).cast("bigint")
        )
        num_probes = 1
        while not active.isEmpty():
            thresholds = top_k.filter(F.col("rank") == k).select(
                "query", "score", "vec_id"
            )
            active = active.join(
                thresholds.toDF("query", *_THRESHOLD_COLUMNS), "query", "left"
            )
            active = active.withColumns(
                {name: F.nvl(name, F.lit(_NO_SCORE)) for name in _THRESHOLD_COLUMNS}
            )
            route = partial(
                _route_queries, self.directory, self.section_starts, num_probes
            )
            routed = active.mapInArrow(
                route, f"{active.schema.toDDL()}, sections array<bigint>"
            )
            routed = materialize(routed)
            candidates = self._visit(routed, k, skip_own).unionByName(
                top_k.drop("rank")
            )
            ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
            top_k = materialize(ranked.filter(F.col("rank") <= k))
            active = routed.filter("cursor >= 0").drop(*_THRESHOLD_COLUMNS, "sections")
            num_probes = probes_per_round
        return top_k.select("query_id", "rank", "vec_id", "score")

    def save(self, path: str) -> None:
        """Write the index for ``load_pivot_index``. Fails if one already exists at ``path``."""
        self.rows.write.parquet(f"{path}/rows")
        vectors = pa.array(self.directory.pivots.tolist(), pa.list_(pa.int64()))
        pivots = pa.table({"pivot": np.arange(len(vectors)), "embedding": vectors})
        self.rows.sparkSession.createDataFrame(pivots).write.parquet(f"{path}/pivots")

    def _visit(self, routed: DataFrame, k: int, skip_own: bool) -> DataFrame:
        search = partial(_search_sections, self.directory.pivots, k, skip_own)
        result_schema = "query bigint, query_id bigint, vec_id bigint, score bigint"
        return self._deal(routed).mapInArrow(search, result_schema)

    def _deal(self, routed: DataFrame) -> DataFrame:
        """Co-partition sections and queries so a task loads the vectors, then streams the queries.

        Queries to a hot section are salted by ``lane`` to handle skew. The section is replicated
        once per salt value, and each of its replicas goes to a different task.
        """
        spark = routed.sparkSession
        num_partitions = max(len(self.section_starts), get_shuffle_partitions(spark))
        probes = routed.withColumn("section", F.explode("sections")).drop(
            "sections", "cursor"
        )
        num_salts = F.least(
            F.ceil(F.count("*") / MAX_GROUP_ROWS.get(spark)), F.lit(num_partitions)
        )
        # Safe to broadcast: two numbers per section, for at most MAX_SECTIONS sections.
        salt_counts = F.broadcast(
            probes.groupBy("section").agg(num_salts.alias("lanes"))
        )
        all_salts_expr = "explode(sequence(0, lanes - 1))"
        query_salt_expr = "pmod(xxhash64(query), lanes)"
        replicated_rows = self.rows.join(salt_counts, "section").withColumn(
            "lane", F.expr(all_salts_expr)
        )
        probes = probes.join(salt_counts, "section").withColumn(
            "lane", F.expr(query_salt_expr)
        )
        return (
            replicated_rows.unionByName(probes, allowMissingColumns=True)
            .repartitionById(
                num_partitions, F.expr(f"int((section + lane) % {num_partitions})")
            )
            .sortWithinPartitions("section", "query", "pivot", "distance", "vec_id")
            .drop("lane", "lanes")
        )


def build_pivot_index(
    vectors: DataFrame,
    max_pivots: int = 1024,
    sample_rows: int = 20_000,
    section_bytes: int = 64 << 20,
) -> PivotIndex:
    """Build an index over ``vectors``, which must have a ``vec_id`` and an integer ``embedding``.

    The pivots are the frequent vectors and cluster centroids of a sample of at most
    ``sample_rows`` vectors. They affect only pruning efficiency, never search results. A section
    uses at most ``section_bytes`` of task memory, and duplicates of a vector span as many sections
    as needed.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones,
    are zero-padded. Duplicate rows are separate candidates, other columns are ignored, and an
    empty index returns no results. A vector whose squared norm exceeds 62 bits raises an error.
    """
    if min(max_pivots, sample_rows, section_bytes) < 1:
        raise ValueError("max_pivots, sample_rows and section_bytes must be positive")
    valid_vectors = materialize(
        _filter_valid_vectors(vectors).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    num_rows, dim = valid_vectors.selectExpr(
        "count(*)", "greatest(max(size(embedding)), 1)"
    ).first()
    rows_per_task = max(
        _ANNULUS_ROWS,
        -(-num_rows // valid_vectors.sparkSession.sparkContext.defaultParallelism),
    )
    section_rows = max(1, min(rows_per_task, section_bytes // (8 * dim)))
    if num_rows > MAX_SECTIONS * section_rows:
        raise ValueError(
            f"The index would have over {MAX_SECTIONS} sections; raise section_bytes"
        )

    sample = bounded_sample(valid_vectors, sample_rows, F.xxhash64("row")).toArrow()[
        "embedding"
    ]
    pivots = _select_pivots(
        _to_matrix(sample, dim), min(max_pivots, isqrt(num_rows) // 2 + 1)
    )
    keyed = valid_vectors.mapInArrow(
        partial(_key_by_pivot, pivots),
        f"{valid_vectors.schema.toDDL()}, pivot bigint, distance double",
    )
    key_cols = ["pivot", "distance", "vec_id"]
    numbered = number_rows(materialize(keyed), [*key_cols, "row"], "number")
    section_expr = f"(number - 1) div {section_rows} AS section"
    return _build_index_from_rows(
        numbered.selectExpr(section_expr, *key_cols, "embedding"), pivots
    )


def load_pivot_index(spark: SparkSession, path: str) -> PivotIndex:
    """Load an index written by ``PivotIndex.save``. Its rows are scanned once and not shuffled."""
    rows, pivots = (
        spark.read.parquet(escape_glob(f"{path}/{name}")) for name in ("rows", "pivots")
    )
    vectors = pivots.toArrow().sort_by("pivot")["embedding"]
    return _build_index_from_rows(
        rows, _to_matrix(vectors, len(vectors[0]) if len(vectors) else 1)
    )


def _build_index_from_rows(rows: DataFrame, pivots: np.ndarray) -> PivotIndex:
    """Build the index. Rows are in key order, so it has fewer annuli than sections plus pivots."""
    norm = F.expr("sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))")
    annuli = rows.groupBy("section", "pivot").agg(
        F.min("distance"), F.max("distance"), F.max(norm), F.min("vec_id"), F.count("*")
    )
    sorted_annuli = annuli.toArrow().sort_by(
        [("section", "ascending"), ("pivot", "ascending")]
    )
    section_ids, *annulus_stats, row_counts = (
        column.to_numpy() for column in sorted_annuli.columns
    )
    starts = np.unique(section_ids, return_index=True)[1]
    return PivotIndex(
        rows, int(row_counts.sum()), Annuli(pivots, *annulus_stats), starts
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select("vec_id", "embedding")
    if not isinstance(
        getattr(rows.schema[1].dataType, "elementType", None), IntegralType
    ):
        raise ValueError("An embedding must be an array of integers; see quantise()")
    valid_rows = rows.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)"
    )
    return valid_rows.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<bigint>")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    if _l2_norms(matrix).max(initial=0) > 2**31:
        raise OverflowError(
            "A vector is too long for 64-bit scores; quantise on a smaller scale"
        )
    return matrix[:, :width]


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix, axis=1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using much faster doubles when sums fit in 53 bits."""
    if _l2_norms(left).max(initial=0) * _l2_norms(right).max(initial=0) < 2**52:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmax(
        _inner_products(vectors, pivots) - _l2_norms(pivots) ** 2 / 2, axis=1
    )


def _may_enter_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    thresholds: np.ndarray,
    threshold_ids: np.ndarray,
):
    """Check whether each candidate outranks the current k-th best, breaking ties by smaller id."""
    return (scores > thresholds) | ((scores == thresholds) & (ids < threshold_ids))


def _select_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select duplicated vectors that exceed the mean cluster size, plus centroids for the rest."""
    distinct, inverse, counts = np.unique(
        sample, axis=0, return_inverse=True, return_counts=True
    )
    is_frequent = counts > max(1, len(sample) / num_pivots)
    infrequent = sample[~is_frequent[inverse.ravel()]]
    return np.vstack(
        [
            distinct[is_frequent],
            _fit_centroids(infrequent, num_pivots - is_frequent.sum()),
        ]
    )


def _fit_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run a few k-means iterations with integer centroids. Assumes a randomly ordered sample."""
    centroids = sample[:num_clusters].copy()
    for _ in range(_LLOYD_STEPS if len(sample) else 0):
        nearest = _find_nearest_pivots(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        cluster_sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = sums[cluster_sizes > 0] // cluster_sizes[cluster_sizes > 0, None]
    return centroids


def _slice_batches(batches: Batches, cells_per_row: int) -> Batches:
    max_rows = max(1, _MAX_BATCH_CELLS // cells_per_row)
    return (
        batch.slice(offset, max_rows)
        for batch in batches
        for offset in range(0, batch.num_rows, max_rows)
    )


def _key_by_pivot(pivots: np.ndarray, batches: Batches) -> Batches:
    for batch in _slice_batches(batches, max(pivots.shape)):
        vectors = _to_matrix(batch["embedding"], pivots.shape[1])
        nearest = _find_nearest_pivots(vectors, pivots)
        batch = batch.append_column("pivot", pa.array(nearest))
        yield batch.append_column(
            "distance", pa.array(_l2_norms(vectors - pivots[nearest]))
        )


def _route_queries(
    directory: Annuli, starts: np.ndarray, width: int, batches: Batches
) -> Batches:
    """Route each query to the next ``width`` sections, nearest first, that could improve its top k.

    ``cursor`` is the query's position in that order, or -1 when no candidate sections remain.
    """
    min_ids = np.minimum.reduceat(directory.first_id, starts)
    for batch in _slice_batches(
        batches, max(len(directory.pivot), directory.pivots.shape[1])
    ):
        queries = _to_matrix(batch["embedding"], directory.pivots.shape[1])
        probe_distances, upper_bounds = directory.bounds(queries)
        order = np.argsort(
            np.minimum.reduceat(probe_distances, starts, axis=1), axis=1, kind="stable"
        )
        upper_bounds = np.take_along_axis(
            np.maximum.reduceat(upper_bounds, starts, axis=1), order, axis=1
        )
        cursors, *thresholds = (
            batch[name].to_numpy()[:, None] for name in ("cursor", *_THRESHOLD_COLUMNS)
        )
        is_pending = np.arange(len(starts)) >= cursors
        is_candidate = is_pending & _may_enter_top_k(
            upper_bounds, min_ids[order], *thresholds
        )
        is_selected = is_candidate & (np.cumsum(is_candidate, axis=1) <= width)
        is_deferred = is_candidate & ~is_selected
        cursors = pa.array(
            np.where(is_deferred.any(axis=1), is_deferred.argmax(axis=1), -1)
        )
        batch = batch.set_column(
            batch.schema.get_field_index("cursor"), "cursor", cursors
        )
        offsets = np.append(0, np.cumsum(is_selected.sum(axis=1)))
        yield batch.append_column(
            "sections", pa.ListArray.from_arrays(offsets, order[is_selected])
        )


def _search_sections(
    pivots: np.ndarray, k: int, skip_own: bool, batches: Batches
) -> Batches:
    def split_at_group_boundaries() -> Batches:
        for batch in batches:
            is_query = batch["query"].is_valid().to_numpy(zero_copy_only=False)
            boundaries = (
                np.flatnonzero(np.diff(2 * batch["section"].to_numpy() + is_query)) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, batch.num_rows])
            )

    def get_group_key(batch: pa.RecordBatch) -> tuple[int, bool]:
        return batch["section"][0].as_py(), batch["query"][0].is_valid

    for (_, is_query_group), group_batches in groupby(
        split_at_group_boundaries(), get_group_key
    ):
        if not is_query_group:
            section = _Section(pivots, pa.Table.from_batches(list(group_batches)))
            continue
        for probes in _slice_batches(
            group_batches, max(_ANNULUS_ROWS, len(section.members))
        ):
            yield section.search(probes, k, skip_own)


class _Section:
    """An in-memory index section, split into annuli of at most ``_ANNULUS_ROWS`` rows."""

    def __init__(self, pivots: np.ndarray, rows: pa.Table):
        pivot_ids = rows["pivot"].to_numpy()
        distances = rows["distance"].to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["embedding"], pivots.shape[1])
        rank_in_pivot = np.arange(len(pivot_ids)) - np.searchsorted(
            pivot_ids, pivot_ids
        )
        starts = np.flatnonzero(rank_in_pivot % _ANNULUS_ROWS == 0)
        outer_radii = np.maximum.reduceat(distances, starts)
        max_norms = np.maximum.reduceat(_l2_norms(self.vectors), starts)
        min_ids = np.minimum.reduceat(self.ids, starts)
        self.annuli = Annuli(
            pivots,
            pivot_ids[starts],
            distances[starts],
            outer_radii,
            max_norms,
            min_ids,
        )
        # Sort each annulus by id, so a stable sort by score breaks ties by id.
        spans = pairwise([*starts, len(pivot_ids)])
        self.members = [start + np.argsort(self.ids[start:end]) for start, end in spans]

    def search(self, probes: pa.RecordBatch, k: int, skip_own: bool) -> pa.RecordBatch:
        """Return each query's top ``k`` matches in this section that meet its score threshold.

        Annuli are scanned in groups of increasing size, nearest group first.
        """
        queries = _to_matrix(probes["embedding"], self.vectors.shape[1])
        query_ids, thresholds, threshold_ids = (
            probes[name].to_numpy().copy() for name in ("vec_id", *_THRESHOLD_COLUMNS)
        )
        scores, ids = np.full((2, len(queries), k), _NO_SCORE)
        probe_distances, upper_bounds = self.annuli.bounds(queries)
        steps = np.log2(probe_distances.argsort(axis=1).argsort(axis=1) + 1) // 3
        for step in np.unique(steps):
            for annulus, members in enumerate(self.members):
                active = np.flatnonzero(steps[:, annulus] == step)
                best_case = upper_bounds[active, annulus], self.annuli.first_id[annulus]
                active = active[
                    _may_enter_top_k(
                        *best_case, thresholds[active], threshold_ids[active]
                    )
                ]
                if not len(active):
                    continue
                candidate_scores = _inner_products(
                    queries[active], self.vectors[members]
                )
                if skip_own:
                    candidate_scores[query_ids[active, None] == self.ids[members]] = (
                        _NO_SCORE
                    )
                meets_threshold = candidate_scores.max(axis=1) >= thresholds[active]
                active = active[meets_threshold]
                candidate_scores = candidate_scores[meets_threshold]
                top_indices = np.argsort(-candidate_scores, axis=1, kind="stable")[
                    :, :k
                ]
                merged_scores = np.hstack(
                    [
                        scores[active],
                        np.take_along_axis(candidate_scores, top_indices, axis=1),
                    ]
                )
                merged_ids = np.hstack([ids[active], self.ids[members][top_indices]])
                order = np.lexsort((merged_ids, -merged_scores))[:, :k]
                scores[active] = np.take_along_axis(merged_scores, order, axis=1)
                ids[active] = np.take_along_axis(merged_ids, order, axis=1)
                active = active[
                    _may_enter_top_k(
                        scores[active, -1],
                        ids[active, -1],
                        thresholds[active],
                        threshold_ids[active],
                    )
                ]
                thresholds[active], threshold_ids[active] = (
                    scores[active, -1],
                    ids[active, -1],
                )
        row, rank = np.nonzero((scores >= thresholds[:, None]) & (scores > _NO_SCORE))
        query_cols = {"query": probes["query"].take(row), "query_id": query_ids[row]}
        return pa.record_batch(
            query_cols | {"vec_id": ids[row, rank], "score": scores[row, rank]}
        )
