"""Robust linear regression of ``y`` on ``x`` per group, minimising the Huber loss.

The loss is half the squared residual up to ``delta``, and grows linearly beyond it.
"""

from functools import partial, reduce
from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.regression import LineFit
from lidwise.operators.groups import Groups, map_groups
from lidwise.scratch import materialize

_RESULT_SCHEMA = "intercept double, slope double, bound double"
_MAX_STEPS = 500
_MAX_STALLED_PASSES = 30
_X_BINS = 32
_RESIDUAL_BIN_WIDTH = 0.01


def fit_huber_lines(
    points: DataFrame,
    keys: list[str],
    delta: float,
    tolerance: float = 5e-5,
    tasks: int | None = None,
) -> DataFrame:
    """Fit groups of any size in a few passes. Each group needs at least two distinct ``x`` values.

    Each pass bins the points by ``x`` and by their residual from the current line, and fits the
    next line to the bin centroids. The loss is convex, so the minimum loss on the centroids is a
    lower bound for the points. A group converges when its current loss is within ``tolerance`` of
    that bound, and only converged fits are returned. Passes continue while groups converge or the
    optimality gap shrinks; a ``RuntimeError`` is raised only if both stall.

    A small group has nearly as many bins as points, so map-side aggregation only wastes memory.
    If every group is known to fit in a task, set ``tasks`` to repartition by key first.
    """

    def shuffle(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, *keys) if tasks else df

    initial_fit = LineFit("x", "y")
    probabilities = F.lit([i / _X_BINS for i in range(1, _X_BINS)])
    fits = materialize(
        shuffle(points)
        .groupBy(*keys)
        .agg(
            initial_fit.intercept.alias("intercept"),
            initial_fit.slope.alias("slope"),
            F.percentile_approx("x", probabilities).alias("x_quantiles"),
            (F.max("x") - F.min("x")).alias("x_range"),
        )
    )
    # Combine quantile and equal-width bins to resolve bursts of points between long gaps.
    x_bin = f"size(filter(x_quantiles, q -> q <= x)) + floor({_X_BINS} * x / x_range) AS x_bin"
    points = materialize(
        shuffle(points).join(shuffle(fits), keys).selectExpr(*keys, "x", "y", x_bin)
    )

    residual = F.expr("y - intercept - slope * x")
    quadratic_part = F.least(F.abs(residual), F.lit(delta))
    residual_bin = F.floor(F.asinh(residual * 1e6) / _RESIDUAL_BIN_WIDTH).alias(
        "residual_bin"
    )
    converged = []
    best_progress = (inf, inf)
    stalled_passes = 0
    while stalled_passes < _MAX_STALLED_PASSES:
        centroids = materialize(
            shuffle(points)
            .join(shuffle(fits), keys)
            .groupBy(*keys, "intercept", "slope", "x_bin", residual_bin)
            .agg(
                F.avg("x").alias("x"),
                F.avg("y").alias("y"),
                F.count("*").alias("weight"),
                F.sum(quadratic_part * (F.abs(residual) - quadratic_part / 2)).alias(
                    "loss"
                ),
            )
        )
        refits = map_groups(
            centroids, keys, ["x", "y"], partial(_solve, delta), _RESULT_SCHEMA, tasks
        )
        evaluated = materialize(
            centroids.groupBy(*keys, "intercept", "slope")
            .agg(F.sum("weight").alias("points"), F.sum("loss").alias("loss"))
            .join(
                refits.selectExpr(*keys, "struct(intercept, slope, bound) AS next"),
                keys,
            )
            .withColumn(
                "is_done", F.col("loss") <= F.col("next.bound") * (1 + tolerance) + 1e-7
            )
        )
        converged.append(evaluated.filter("is_done"))
        pending = evaluated.filter("NOT is_done")
        fits = pending.select(*keys, "next.intercept", "next.slope")
        num_pending, gap = pending.selectExpr(
            "count(*)", "sum(1 - next.bound / loss)"
        ).first()
        if not num_pending:
            result = reduce(DataFrame.union, converged)
            return result.select(*keys, "points", "intercept", "slope", "loss")
        stalled_passes += 1
        if (num_pending, gap * (1 + tolerance)) < best_progress:
            best_progress = (num_pending, gap)
            stalled_passes = 0
    raise RuntimeError(f"Robust fits have stopped converging: {fits.first()}")


def _solve(delta: float, groups: Groups) -> dict[str, np.ndarray]:
    """Minimise the Huber loss with damped Newton steps.

    At full damping this is iteratively reweighted least squares, which never increases the loss.
    """
    weight = groups["weight"]
    count = groups.sum(weight)
    mean_y = groups.sum(weight * groups["y"]) / count
    x = groups["x"]
    y = groups["y"] - groups.spread(mean_y)

    def compute_residuals(coefs: np.ndarray) -> np.ndarray:
        return y - groups.spread(coefs[0]) - groups.spread(coefs[1]) * x

    def compute_loss(coefs: np.ndarray) -> np.ndarray:
        abs_residual = np.abs(compute_residuals(coefs))
        quadratic_part = np.minimum(abs_residual, delta)
        return groups.sum(weight * quadratic_part * (abs_residual - quadratic_part / 2))

    def newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        total_curvature = groups.sum(curvature)
        mean_x = groups.sum(curvature * x) / total_curvature
        dx = x - groups.spread(mean_x)
        slope = groups.sum(gradient * dx) / groups.sum(curvature * dx * dx)
        return np.array(
            [groups.sum(gradient) / total_curvature - slope * mean_x, slope]
        )

    coefs = newton_step(weight * y, weight)
    loss = compute_loss(coefs)
    damping = np.ones(len(count))
    lower_bound = np.zeros(len(count))
    for _ in range(_MAX_STEPS):
        residual = compute_residuals(coefs)
        gradient = np.clip(residual, -delta, delta)
        outlier_curvature = (
            groups.spread(damping) * delta / np.maximum(np.abs(residual), delta)
        )
        curvature = np.where(gradient == residual, 1.0, outlier_curvature)
        trial = coefs + newton_step(weight * gradient, weight * curvature)

        # The linearised gradient after the step satisfies the normal equations, so by duality it
        # gives a lower bound on the minimum loss.
        dual = gradient + curvature * (compute_residuals(trial) - residual)
        dual /= groups.spread(np.maximum(groups.max(np.abs(dual)) / delta, 1))
        lower_bound = np.fmax(
            lower_bound, groups.sum(weight * dual * (residual - dual / 2))
        )

        trial_loss = compute_loss(trial)
        improved = trial_loss <= loss
        coefs, loss = np.where(improved, trial, coefs), np.where(
            improved, trial_loss, loss
        )
        damping = np.clip(damping * np.where(improved, 0.25, 8), 1e-9, 1)
        if np.all(loss <= lower_bound * (1 + 1e-7) + 1e-9):
            break
    return {"intercept": coefs[0] + mean_y, "slope": coefs[1], "bound": lower_bound}
