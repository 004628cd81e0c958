"""Unsupervised clustering of CH4 curve shapes."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import micros_between
from lidwise.functions.numbers import is_finite
from lidwise.operators.closures import Closures
from lidwise.plans.models.training import to_feature_vector, fit_deterministically
from lidwise.schemas import CLOSURE_KEY
from lidwise.scratch import materialize


def closure_shapes(
    closures: Closures, num_bins: int = 8, min_range_ppb: float = 1
) -> DataFrame:
    """Compute each closure's mean CH4 in equal-width time bins, min-max scaled to [0, 1].

    Closures with an empty bin or a flat curve are excluded.
    """
    bin_means = (
        F.avg(F.when(F.col("bin") == i, F.col("ch4"))) for i in range(num_bins)
    )
    return (
        closures.readings()
        .filter(is_finite("ch4"))
        .withColumn("length", micros_between("active_start", "active_end"))
        .withColumn(
            "bin",
            F.expr(f"least(elapsed_micros * {num_bins} div length, {num_bins - 1})"),
        )
        .groupBy(*CLOSURE_KEY)
        .agg(F.array(*bin_means).alias("means"))
        .selectExpr(
            "*",
            "array_min(means) AS low",
            "array_max(means) - array_min(means) AS range",
        )
        .filter(
            (F.size(F.array_compact("means")) == num_bins)
            & (F.col("range") > min_range_ppb)
        )
        .selectExpr(
            *CLOSURE_KEY, "transform(means, mean -> (mean - low) / range) AS shape"
        )
    )


def cluster_shapes(
    closures: Closures, num_clusters: int = 5, num_bins: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster shapes with k-means and add each shape's ``distance`` to its cluster centroid."""
    shapes = materialize(closure_shapes(closures, num_bins))
    shapes = shapes.withColumn("features", to_feature_vector("shape"))
    # A single initialization can converge on outliers, so keep the lowest-cost model of several.
    estimators = [
        KMeans(
            k=num_clusters,
            initMode=mode,
            seed=seed + i,
            tol=5e-3,
            predictionCol="cluster_no",
        )
        for i, mode in enumerate(["k-means||", "random", "random"])
    ]
    if models := fit_deterministically(shapes, CLOSURE_KEY, *estimators):
        clustered = min(models, key=_rounded_training_cost).transform(shapes)
    else:
        clustered = shapes.withColumn("cluster_no", F.lit(0))
    centroids = clustered.groupBy("cluster_no").agg(
        F.array(*(F.avg(F.col("shape")[i]) for i in range(num_bins))).alias("centre")
    )
    squared_diffs = "zip_with(shape, centre, (a, b) -> (a - b) * (a - b))"
    # Safe to broadcast: there is one centroid per cluster, regardless of the data size.
    return clustered.join(F.broadcast(centroids), "cluster_no").selectExpr(
        *CLOSURE_KEY,
        "shape",
        "cluster_no",
        f"sqrt(aggregate({squared_diffs}, 0d, (total, square) -> total + square)) AS distance",
    )


def _rounded_training_cost(model: KMeansModel) -> float:
    """Round the training cost so floating-point noise cannot break ties between equivalent fits."""
    return float(f"{model.summary.trainingCost:.5g}")
