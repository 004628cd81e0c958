"""Nonlinear, robust and piecewise linear models of a single closure's CH4 curve."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import block_start
from lidwise.functions.numbers import is_finite
from lidwise.operators.closures import Closures
from lidwise.operators.curves import CurveFamily, fit_curves
from lidwise.operators.robust import fit_huber_lines
from lidwise.operators.segments import Segmenter, segment_series, segment_small_series
from lidwise.plans.ebullition.bubbles import resample_to_seconds
from lidwise.schemas import CLOSURE_KEY
from lidwise.scratch import materialize

MIN_DISTINCT_TIMES = 10

SATURATION_CURVE = CurveFamily(
    basis=lambda seconds, bend, math: -math.expm1(-bend * seconds) / bend,
    lowest_shape=0.0001,
    highest_shape=0.1,
    x_scale=10,
)


def fit_saturation_curves(closures: Closures) -> DataFrame:
    """Fit ``start_ppb + initial_slope * (1 - exp(-bend * t)) / bend`` to each closure.

    ``t`` is the time since the closure's first finite CH4 value. Gas accumulating in the chamber
    suppresses the flux, so a linear fit underestimates it.
    """
    points = closures.analyse(
        lambda readings, _: _select_fit_points(readings, "elapsed - first_elapsed")
    )
    fits = fit_curves(points, CLOSURE_KEY, SATURATION_CURVE)
    return fits.toDF(
        *CLOSURE_KEY, "points", "start_ppb", "initial_slope", "bend", "rmse"
    )


def robust_slopes(closures: Closures, delta_ppb: float = 2) -> DataFrame:
    """Fit a line to each closure's CH4 using the Huber loss, which is robust to spikes."""

    def fit_lines(readings: DataFrame, num_tasks: int | None = None) -> DataFrame:
        points = materialize(_select_fit_points(readings, "elapsed"))
        return fit_huber_lines(points, CLOSURE_KEY, delta_ppb, tasks=num_tasks)

    regular, oversized = closures.by_size()
    fits = fit_lines(regular, closures.tasks())
    return fits if oversized is None else fits.union(fit_lines(oversized))


def detect_change_points(
    closures: Closures, penalty: float = 1000, min_points: int = 5
) -> DataFrame:
    """Find the minimum-cost piecewise linear segmentation of each closure's per-second CH4.

    Bubbles and leaks appear as segment boundaries, so no rate threshold is needed.
    """

    def to_points(readings: DataFrame) -> DataFrame:
        return resample_to_seconds(readings.filter(is_finite("ch4"))).selectExpr(
            *CLOSURE_KEY, "double(micros div 1000000) AS x", "ch4 AS y"
        )

    segmenter = Segmenter(penalty, min_points)
    regular, oversized = closures.by_size()
    segments = segment_small_series(
        to_points(regular), CLOSURE_KEY, segmenter, closures.tasks()
    )
    if oversized is not None:
        segments = segments.union(
            segment_series(to_points(oversized), CLOSURE_KEY, segmenter)
        )
    start_times = F.transform(
        "starts", lambda second: block_start(second.cast("bigint"), 1)
    )
    return segments.withColumn("piece_starts", start_times).drop("starts")


def _select_fit_points(readings: DataFrame, x_expr: str) -> DataFrame:
    """Select ``x_expr`` as ``x`` and finite CH4 as ``y`` in closures with enough distinct times."""
    readings = readings.filter(is_finite("ch4"))
    closure_stats = readings.groupBy(*CLOSURE_KEY).agg(
        F.count_distinct("elapsed").alias("times"),
        F.min("elapsed").alias("first_elapsed"),
    )
    eligible_closures = materialize(
        closure_stats.filter(F.col("times") >= MIN_DISTINCT_TIMES)
    )
    return readings.join(eligible_closures, CLOSURE_KEY).selectExpr(
        *CLOSURE_KEY, f"{x_expr} AS x", "ch4 AS y"
    )
