"""Classify closures as clean, bubbling, leaking or noisy with a model trained on manual reviews."""

import json
import logging

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.folders import Folder
from lidwise.functions.labels import normalize_label
from lidwise.functions.numbers import finite
from lidwise.operators.closures import Closures
from lidwise.operators.series import Series
from lidwise.plans.ebullition.bubbles import (
    JUMP_PPB_PER_SECOND,
    compute_ch4_steps,
    overall_rate,
)
from lidwise.plans.models.training import (
    to_feature_vector,
    fit_deterministically,
    is_holdout,
)
from lidwise.plans.quality.screening import join_reviews_to_closures
from lidwise.schemas import CLOSURE_KEY
from lidwise.scratch import materialize

log = logging.getLogger(__name__)

VERDICTS = ["clean", "bubble", "leak", "noisy"]

# Neutral feature values, imputed when a closure is too short to compute the feature.
FEATURE_DEFAULTS = {
    "jitter": 0.0,
    "kept_excess": 0.0,
    "rough_share": 0.0,
    "late_to_early": 1.0,
}


def extract_closure_features(closures: Closures) -> DataFrame:
    """Build each closure's ``features`` vector from the steps of its CH4 curve.

    Noise increases the ``jitter`` between consecutive steps. A spike is transient, whereas a bubble
    causes a lasting level shift. A leak makes the second half of the curve flatter than the first.
    """

    def compute_features(readings: DataFrame, series: Series) -> DataFrame:
        steps = compute_ch4_steps(readings, series).filter("rate IS NOT NULL")
        steps = series.with_neighbours(steps, "rate").selectExpr(
            *steps.columns,
            "abs(rate - previous.rate) * seconds AS turn",
            f"abs(rate - median_rate) > {JUMP_PPB_PER_SECOND} AS is_rough",
        )
        steps = series.with_overall(steps, middle=F.avg("micros"))
        early_rate, late_rate = (
            overall_rate(f"NOT is_rough AND micros {op} middle") for op in "<>"
        )
        return (
            series.with_median(steps, "turn", "jitter")
            .groupBy(*CLOSURE_KEY)
            .agg(
                F.max("jitter").alias("jitter"),
                F.expr(
                    "sum(rise - median_rate * seconds) FILTER (WHERE is_rough) AS kept_excess"
                ),
                F.expr("avg(int(is_rough)) AS rough_share"),
                F.try_divide(late_rate, early_rate).alias("late_to_early"),
            )
        )

    raw_features = closures.analyse(compute_features)
    feature_cols = (
        F.asinh(F.coalesce(finite(name), F.lit(default)))
        for name, default in FEATURE_DEFAULTS.items()
    )
    return (
        closures.periods()
        .join(raw_features, CLOSURE_KEY, "left")
        .select(
            *CLOSURE_KEY, to_feature_vector(F.array(*feature_cols)).alias("features")
        )
    )


def get_closure_labels(closures: Closures, reviews: DataFrame) -> DataFrame:
    """Return the latest valid review label for each closure that has one."""
    valid_reviews = reviews.withColumn("label", normalize_label("verdict")).filter(
        F.col("label").isin(VERDICTS)
    )
    return (
        join_reviews_to_closures(closures, valid_reviews)
        .groupBy(*CLOSURE_KEY)
        .agg(F.max_by("label", "review_id").alias("label"))
    )


def train(examples: DataFrame, model_path: str, seed: int = 0) -> bool:
    """Fit a random forest to labelled examples and save it. Return False if there are no examples.

    Class weights are balanced so that clean closures do not dominate the rare fault classes.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    if not class_counts:
        return False
    class_weights = F.lit(
        [max(class_counts.values()) / class_counts.get(label, 1) for label in VERDICTS]
    )
    class_index = (F.array_position(F.lit(VERDICTS), F.col("label")) - 1).cast("int")
    class_metadata = {"ml_attr": {"type": "nominal", "vals": VERDICTS}}
    training_data = examples.select(
        *CLOSURE_KEY,
        "features",
        class_index.cast("double").alias("class", metadata=class_metadata),
        class_weights[class_index].alias("weight"),
    )
    forest = RandomForestClassifier(
        labelCol="class",
        weightCol="weight",
        numTrees=30,
        maxDepth=4,
        maxBins=64,
        seed=seed,
    )
    [model] = fit_deterministically(training_data, CLOSURE_KEY, forest)
    model.save(model_path)
    return True


def predict(features: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model and add its label as the ``predicted`` column."""
    scored = RandomForestClassificationModel.load(model_path).transform(features)
    predicted = F.lit(VERDICTS)[F.col("prediction").cast("int")]
    return scored.select(*features.columns, predicted.alias("predicted"))


def compute_holdout_recall(classified: DataFrame) -> dict[str, float]:
    """Compute per-class recall on the labelled holdout closures."""
    holdout = classified.filter("held_out AND label IS NOT NULL")
    recall = holdout.groupBy("label").agg(F.expr("avg(int(predicted = label))"))
    return dict(sorted(recall.collect()))


def classify(closures: Closures, reviews: DataFrame, models_dir: str) -> DataFrame:
    """Train and save a model, then classify every closure. Without training labels, predict clean.

    Every fourth day of the month is held out of training. Each run writes its model and
    ``held_out_recall.json`` to a new folder under ``models_dir``.
    """
    dataset = materialize(
        extract_closure_features(closures)
        .join(get_closure_labels(closures, reviews), CLOSURE_KEY, "left")
        .withColumn("held_out", is_holdout("active_start"))
    )
    run_dir = Folder(closures.spark, models_dir).new_child("classifier")
    if train(
        dataset.filter("label IS NOT NULL AND NOT held_out"), f"{run_dir.uri}/model"
    ):
        classified = predict(dataset, f"{run_dir.uri}/model")
    else:
        classified = dataset.withColumn("predicted", F.lit(VERDICTS[0]))
    recall = compute_holdout_recall(classified)
    run_dir.publish_text("held_out_recall.json", json.dumps(recall))
    log.info("Held-out recall of the classifier in %s: %s", run_dir.uri, recall)
    return classified.drop("features")
