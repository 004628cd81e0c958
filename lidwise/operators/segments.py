"""Optimal piecewise linear segmentation of each group of points.

A segmentation's cost is its sum of squared residuals plus a penalty per segment. The search is
exact: optimal partitioning with the pruning of Killick, Fearnhead and Eckley (2012), known as PELT.
It sweeps the points once, keeping a *state* of candidate segments that could still be part of the
optimal segmentation. None can be pruned while the data is linear, so high-cost candidates are
skipped until a lower bound shows they could be optimal.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidwise.operators.groups import Groups, map_groups, hash_repartition
from lidwise.scratch import materialize
from lidwise.settings import MAX_GROUP_ROWS

# One state row per candidate: the cost before it, its first x and y, and six sums relative to them.
_BEFORE = 0
_X = 1
_Y = 2
_SUMS = slice(3, 9)
_WIDTH = 9
_TILE_SIZE = 48
_SPAN_SIZE = 6 * _TILE_SIZE
_RESULT_SCHEMA = "points bigint, cost double, starts array<double>"


@dataclass(frozen=True)
class Segmenter:
    """Executor-side PELT search with a per-segment penalty and a minimum segment length."""

    penalty: float
    min_points: int

    def cut_whole(self, groups: Groups) -> dict:
        costs, starts = [], []
        for x, y in zip(groups.split("x"), groups.split("y")):
            _, parents, cost, last_start = self._sweep(x, y, np.empty((0, _WIDTH)))
            costs.append(cost)
            starts.append(_backtrack(parents, last_start))
        return {"points": groups.sizes, "cost": costs, "starts": starts}

    def sweep_chunks(
        self, xs: pd.Series, ys: pd.Series, initial_states: pd.Series
    ) -> pd.DataFrame:
        rows = []
        for x, y, state in zip(xs, ys, initial_states):
            state, parents, cost, last_start = self._sweep(
                x, y, state.reshape(-1, _WIDTH)
            )
            # Propagate relative costs: unlike totals, they become independent of earlier chunks.
            offset = state[:, _BEFORE].min()
            state[:, _BEFORE] -= offset
            links = {}
            for node in [last_start, *state[:, _X]]:
                while node in parents and node not in links:
                    links[node] = parents[node]
                    node = parents[node]
            rows.append(
                (
                    state.ravel(),
                    offset,
                    cost - offset,
                    last_start,
                    [*links],
                    [*links.values()],
                )
            )
        return pd.DataFrame(
            rows, columns=["left", "spent", "closing", "last", "node", "parent"]
        )

    def _sweep(self, x: np.ndarray, y: np.ndarray, state: np.ndarray) -> tuple:
        """Extend the candidate segments in ``state`` over more points.

        Returns the updated state; for each x, the start of the best segment that ends just before
        it; and the cost and last segment start of the best segmentation up to the final point.
        """
        parents = {}
        for offset in range(0, len(x), _SPAN_SIZE):
            span = x[offset : offset + _SPAN_SIZE], y[offset : offset + _SPAN_SIZE]
            result = self._sweep_leaders(*span, state) or self._sweep_all(*span, state)
            state, span_parents, best_costs, last_start = result
            parents |= span_parents
        return state, parents, best_costs[-1], last_start

    def _sweep_leaders(
        self, x: np.ndarray, y: np.ndarray, state: np.ndarray
    ) -> tuple | None:
        """Run ``_sweep_all``, skipping candidates more than half a penalty above the best cost.

        Extending a segment adds at least the squared residuals of the new points around their own
        fit. If that lower bound keeps every skipped candidate above the best cost at every point,
        the result is exact. Returns ``None`` otherwise, or if there are few candidates.
        """
        if len(state) < _SPAN_SIZE // 2:
            return None
        totals = state[:, _BEFORE] + self._costs(state[:, _SUMS].T)
        is_skipped = np.isfinite(totals) & (totals > totals.min() + self.penalty / 2)
        active, parents, best_costs, last_start = self._sweep_all(
            x, y, state[~is_skipped]
        )
        dx, dy = x - x[0], y - y[0]
        sums = np.cumsum([np.ones(len(x)), dx, dy, dx * dx, dx * dy, dy * dy], axis=1)
        min_added_cost = np.nan_to_num(self._costs(sums) - self.penalty, posinf=0)
        if np.any(
            totals[is_skipped].min(initial=np.inf) + min_added_cost <= best_costs
        ):
            return None

        skipped = state[is_skipped]
        n, sx, sy, sxx, sxy, syy = sums[:, -1]
        ox = x[0] - skipped[:, _X]
        oy = y[0] - skipped[:, _Y]
        skipped[:, _SUMS] += np.column_stack(
            [
                np.full(len(skipped), n),
                sx + n * ox,
                sy + n * oy,
                sxx + ox * (2 * sx + n * ox),
                sxy + ox * sy + oy * (sx + n * ox),
                syy + oy * (2 * sy + n * oy),
            ]
        )
        state = np.vstack([skipped, active])
        return (
            state[np.argsort(state[:, _X], kind="stable")],
            parents,
            best_costs,
            last_start,
        )

    def _sweep_all(self, x: np.ndarray, y: np.ndarray, state: np.ndarray) -> tuple:
        """Like ``_sweep``, but evaluate every candidate and return the best cost at every point."""
        parents = {}
        best_costs = np.empty(len(x))
        cost = 0.0
        last_start = -np.inf
        if len(state):
            costs = state[:, _BEFORE] + self._costs(state[:, _SUMS].T)
            cost = costs.min()
            last_start = state[costs.argmin(), _X]
        for offset in range(0, len(x), _TILE_SIZE):
            tile_x = x[offset : offset + _TILE_SIZE]
            tile_y = y[offset : offset + _TILE_SIZE]
            num_old, size = len(state), len(tile_x)
            state = np.vstack([state, np.zeros((size, _WIDTH))])
            state[num_old:, _X], state[num_old:, _Y] = tile_x, tile_y
            dx = tile_x - state[:, [_X]]
            in_segment = dx >= 0
            dx = dx * in_segment
            dy = (tile_y - state[:, [_Y]]) * in_segment
            sums = np.cumsum([in_segment, dx, dy, dx * dx, dx * dy, dy * dy], axis=2)
            sums += state[:, _SUMS].T[:, :, None]
            costs = self._costs(sums)

            # No segment can start and end within a stride, so compute its prefix costs together.
            prefix = np.concatenate(
                [state[:num_old, _BEFORE], [cost], np.full(size, np.inf)]
            )
            for end in range(0, size, self.min_points):
                stride = slice(end, end + self.min_points)
                prefix[num_old + 1 :][stride] = (
                    prefix[:-1, None] + costs[:, stride]
                ).min(axis=0)
            totals = prefix[:-1, None] + costs
            best_starts = state[totals.argmin(axis=0), _X].tolist()
            parents.update(
                zip(state[num_old:, _X].tolist(), [last_start, *best_starts])
            )
            cost, last_start = prefix[-1], best_starts[-1]
            best_costs[offset : offset + size] = prefix[num_old + 1 :]

            # Prune candidates more than a full penalty above the best cost at some point: a segment
            # starting there dominates them once it reaches the minimum length.
            cutoff = max(size - self.min_points + 1, 0)
            exceeds_bound = (
                totals[:, :cutoff] > prefix[num_old + 1 :][:cutoff] + self.penalty
            )
            is_dominated = (exceeds_bound & np.isfinite(costs[:, :cutoff])).any(axis=1)
            state[:, _BEFORE], state[:, _SUMS] = prefix[:-1], sums[:, :, -1].T
            state = state[np.isfinite(prefix[:-1]) & ~is_dominated]
        return state, parents, best_costs, last_start

    def _costs(self, sums: np.ndarray) -> np.ndarray:
        """Return each segment's residual sum of squares plus penalty, or infinity if too short."""
        n, sx, sy, sxx, sxy, syy = sums
        with np.errstate(divide="ignore", invalid="ignore"):
            rss = syy - sy * sy / n - (sxy - sx * sy / n) ** 2 / (sxx - sx * sx / n)
        return np.where(n >= self.min_points, np.maximum(rss, 0) + self.penalty, np.inf)


def segment_small_series(
    points: DataFrame,
    keys: list[str],
    segmenter: Segmenter,
    num_partitions: int | None = None,
) -> DataFrame:
    """Segment groups that are known to fit in a task. ``x`` must hold distinct integer values.

    The result has ``points``, ``cost``, and ``starts``: the first ``x`` of each segment.
    """
    points = points.select(*keys, "x", "y")
    result = map_groups(
        points, keys, ["x"], segmenter.cut_whole, _RESULT_SCHEMA, num_partitions
    )
    return result.where(F.col("points") >= segmenter.min_points)


def segment_series(
    points: DataFrame, keys: list[str], segmenter: Segmenter
) -> DataFrame:
    """Segment groups of any size by processing their chunks in parallel.

    Each chunk depends on the previous chunk's final state. It is first processed with an empty
    state, then reprocessed whenever that input changes. The initial state's influence decays
    quickly, so this usually converges in two passes, and the result matches a sequential sweep.
    """
    chunk_id = F.floor(F.col("x") / MAX_GROUP_ROWS.get(points.sparkSession)).alias(
        "chunk"
    )
    stale = (
        points.groupBy(*keys, chunk_id)
        .agg(F.sort_array(F.collect_list(F.struct("x", "y"))).alias("rows"))
        .select(*keys, "chunk", "rows.x", "rows.y")
        .withColumn("given", F.array().cast("array<double>"))
    )
    sweep = F.pandas_udf(
        segmenter.sweep_chunks,
        "left array<double>, spent double, closing double, last double,"
        " node array<double>, parent array<double>",
    )
    chunk_key = [*keys, "chunk"]
    previous_state = F.lag("swept.left").over(
        Window.partitionBy(*keys).orderBy("chunk")
    )
    is_converged = F.expr(
        "handed IS NULL OR size(handed) = size(given)"
        " AND forall(zip_with(handed, given, (a, b) -> abs(a - b)), gap -> gap < 1e-6)"
    )
    converged = None
    while converged is None or not stale.isEmpty():
        updated = hash_repartition(stale, *chunk_key).withColumn(
            "swept", sweep("x", "y", "given")
        )
        updated = materialize(
            updated if converged is None else updated.union(converged)
        )
        joined = updated.join(
            updated.select(*chunk_key, previous_state.alias("handed")), chunk_key
        )
        converged = joined.where(is_converged).drop("handed")
        stale = joined.where(~is_converged).selectExpr(
            *chunk_key, "x", "y", "handed AS given"
        )

    chunks = converged.selectExpr(
        *chunk_key, "bigint(size(x)) AS points", "swept.*"
    ).drop("left")
    result = map_groups(chunks, keys, ["chunk"], _merge_chunks, _RESULT_SCHEMA)
    return result.where(F.col("points") >= segmenter.min_points)


def _backtrack(parents: dict[float, float], node: float) -> np.ndarray:
    starts = []
    while node in parents:
        starts.append(node)
        node = parents[node]
    return np.array(starts[::-1], dtype=float)


def _merge_chunks(groups: Groups) -> dict:
    """Backtrack the best segmentation across a group's chunks, collecting only segment starts."""
    last_indices = groups.starts + groups.sizes - 1
    starts = [
        _backtrack(
            dict(zip(np.concatenate(nodes), np.concatenate(parents))), last_start
        )
        for nodes, parents, last_start in zip(
            groups.split("node"), groups.split("parent"), groups["last"][last_indices]
        )
    ]
    cost = groups.sum(groups["spent"]) + groups["closing"][last_indices]
    return {"points": groups.sum(groups["points"]), "cost": cost, "starts": starts}
