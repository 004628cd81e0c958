"""Tune the jump threshold for bubble detection against manual review labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidwise.operators.closures import Closures
from lidwise.operators.series import Series
from lidwise.plans.ebullition.bubbles import JUMP_PPB_PER_SECOND, compute_ch4_steps
from lidwise.plans.models.classifier import get_closure_labels
from lidwise.schemas import CLOSURE_KEY


def score_thresholds(closures: Closures, reviews: DataFrame) -> DataFrame:
    """Compute hits, false alarms, misses and F1 at each integer threshold that changes detections.

    A closure is flagged if its maximum step rate exceeds the median by more than the threshold.
    Zero and the current threshold are always included, and ``is_best`` marks the lowest threshold
    with the highest F1. Only the histogram of integer ppb-per-second values is shuffled to a single
    partition, and its size is bounded by the analyser's range.
    """

    def compute_max_jumps(readings: DataFrame, series: Series) -> DataFrame:
        steps = compute_ch4_steps(readings, series).filter("rate IS NOT NULL")
        max_jump = F.expr("ceil(round(max(rate - median_rate), 6)) AS threshold")
        return steps.groupBy(*CLOSURE_KEY).agg(max_jump)

    required_thresholds = closures.spark.sql(
        f"SELECT explode(array(0L, {JUMP_PPB_PER_SECOND})) AS threshold"
    )
    histogram = (
        closures.analyse(compute_max_jumps)
        .join(get_closure_labels(closures, reviews), CLOSURE_KEY)
        .unionByName(required_thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            F.expr("count_if(label = 'bubble') AS bubbling"),
            F.expr("count_if(label != 'bubble') AS calm"),
        )
    )
    asc_window = Window.orderBy("threshold")
    desc_window = Window.orderBy(F.desc("threshold"))
    f1 = F.expr("coalesce(try_divide(2 * hits, 2 * hits + false_alarms + misses), 0)")
    return (
        histogram.select(
            "threshold",
            (F.sum("bubbling").over(desc_window) - F.col("bubbling")).alias("hits"),
            (F.sum("calm").over(desc_window) - F.col("calm")).alias("false_alarms"),
            F.sum("bubbling").over(asc_window).alias("misses"),
        )
        .withColumn("f1", f1)
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("f1"), "threshold")) == 1,
        )
    )
