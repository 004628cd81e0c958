"""Fit a least-squares curve ``y = offset + scale * basis(x, shape)`` to each group of points.

For a fixed shape, linear regression gives the best offset and scale, so only the shape is searched.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.regression import LineFit
from lidwise.operators.groups import Groups, map_groups
from lidwise.scratch import materialize

_GRID_POINTS = 49
_NARROWING_STEPS = 36
_BIN_WIDTH = 1e-4
_RESULT_SCHEMA = "points bigint, offset double, scale double, shape double"


@dataclass(frozen=True)
class CurveFamily:
    """A basis function and the search bounds for its shape parameter.

    In ``basis(x, shape, math)``, ``math`` is either ``numpy`` or ``pyspark.sql.functions``. The
    basis must vary smoothly with ``log(x + x_scale)`` for all shapes within the bounds.
    """

    basis: Callable
    lowest_shape: float
    highest_shape: float
    x_scale: float

    def solve(self, groups: Groups) -> dict[str, np.ndarray]:
        """Search a logarithmic grid of shapes, then refine the best one for each group."""
        x, weight = groups["x"], groups["weight"]
        count = groups.sum(weight)
        mean_y = groups.sum(weight * groups["y"]) / count
        y = groups["y"] - groups.spread(mean_y)

        def fit(shape: np.ndarray) -> np.ndarray:
            basis = self.basis(x, groups.spread(shape), np)
            mean = groups.sum(weight * basis) / count
            basis -= groups.spread(mean)
            weighted = weight * basis
            basis_sum_squares = groups.sum(weighted * basis)
            is_constant = basis_sum_squares <= 1e-26 * count * mean**2
            scale = groups.sum(weighted * y) / np.where(
                is_constant, np.inf, basis_sum_squares
            )
            rss = groups.sum(weight * (y - groups.spread(scale) * basis) ** 2)
            return np.array([rss, shape, scale, mean_y - scale * mean])

        def select_best(current: np.ndarray, candidate: np.ndarray) -> np.ndarray:
            return np.where(candidate[0] < current[0], candidate, current)

        grid = np.geomspace(self.lowest_shape, self.highest_shape, _GRID_POINTS)
        best = fit(np.full(len(count), grid[0]))
        for shape in grid[1:]:
            best = select_best(best, fit(np.full(len(count), shape)))
        step = grid[1] / grid[0]
        for _ in range(_NARROWING_STEPS):
            step = np.sqrt(step)
            lower_fit = fit(np.maximum(best[1] / step, self.lowest_shape))
            upper_fit = fit(np.minimum(best[1] * step, self.highest_shape))
            best = select_best(select_best(best, lower_fit), upper_fit)
            if np.all(np.maximum(lower_fit[0], upper_fit[0]) <= best[0] * (1 + 1e-6)):
                break
        _, shape, scale, offset = best
        num_points = np.rint(count).astype(np.int64)
        return {"points": num_points, "offset": offset, "scale": scale, "shape": shape}


def fit_curves(points: DataFrame, keys: list[str], family: CurveFamily) -> DataFrame:
    """Fit groups of any size by pre-aggregating them into bins 0.01 percent wide in ``x``.

    The curve is effectively linear within a bin, so two weighted points with the bin's mean,
    standard deviation and slope affect the fit just as all of its points do. The RMSE is then
    computed on the original points.
    """
    points = materialize(points)
    x_bin = F.floor(F.log1p(F.col("x") / family.x_scale) / _BIN_WIDTH)
    bins = points.groupBy(*keys, x_bin.alias("x_bin")).agg(
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.stddev_pop("x").alias("spread"),
        F.coalesce(LineFit("x", "y").slope, F.lit(0.0)).alias("slope"),
        (F.count("*") / 2).alias("weight"),
    )
    bin_points = bins.selectExpr(
        "*", "explode(array(-spread, spread)) AS dx"
    ).selectExpr(*keys, "x + dx AS x", "y + slope * dx AS y", "weight")
    curves = materialize(
        map_groups(bin_points, keys, ["x", "y"], family.solve, _RESULT_SCHEMA)
    )
    fitted = F.col("offset") + F.col("scale") * family.basis(
        F.col("x"), F.col("shape"), F
    )
    rmse = F.sqrt(F.avg(F.pow(F.col("y") - fitted, 2))).alias("rmse")
    return points.join(curves, keys).groupBy(*curves.columns).agg(rmse)
