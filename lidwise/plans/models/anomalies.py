"""Multivariate anomaly detection on closures' gas, temperature and water vapour slopes."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.numbers import is_finite, varies
from lidwise.functions.regression import LineFit
from lidwise.operators.closures import Closures
from lidwise.schemas import CLOSURE_KEY
from lidwise.scratch import materialize

CHANNELS = ["ch4", "co2", "chamber_tc", "h2o_li7810"]

# The 99.9th percentile of the chi-squared distribution with one degree of freedom per channel.
ANOMALY_SCORE_THRESHOLD = 18.47


def compute_anomaly_scores(
    closures: Closures,
    chambers: DataFrame,
    min_timestamps: int = 10,
    min_closures: int = 20,
) -> DataFrame:
    """Score each closure's slopes by squared Mahalanobis distance from its analyser's mean.

    Analysers with too few closures or a singular covariance matrix are excluded.
    """
    slopes = materialize(
        _fit_channel_slopes(closures.stored(), min_timestamps).join(
            chambers.select("chamber_id", "analyser_id").dropna(), "chamber_id"
        )
    )
    channel_pairs = combinations_with_replacement(CHANNELS, 2)
    analyser_stats = (
        slopes.groupBy("analyser_id")
        .agg(
            F.count("*").alias("closures"),
            F.least(*map(varies, CHANNELS)).alias("all_vary"),
            *(F.avg(name).alias(f"mean_{name}") for name in CHANNELS),
            *(F.covar_samp(a, b).alias(f"{a}_{b}") for a, b in channel_pairs),
        )
        .filter(F.col("all_vary") & (F.col("closures") >= min_closures))
    )
    scored = slopes.join(analyser_stats, "analyser_id").withColumns(
        {name: F.expr(f"{name} - mean_{name}") for name in CHANNELS}
        | {f"variance_{name}": F.col(f"{name}_{name}") for name in CHANNELS}
        | {"score": F.lit(0.0)}
    )
    # Gaussian elimination: score one channel, then regress it out of the remaining channels.
    for i, name in enumerate(CHANNELS):
        remaining = CHANNELS[i + 1 :]
        pivot = f"if({name}_{name} > 1e-12 * variance_{name}, {name}_{name}, NULL)"
        scored = scored.withColumns(
            {"score": F.expr(f"score + {name} * {name} / {pivot}")}
            | {a: F.expr(f"{a} - {name} * {name}_{a} / {pivot}") for a in remaining}
            | {
                f"{a}_{b}": F.expr(f"{a}_{b} - {name}_{a} * {name}_{b} / {pivot}")
                for a, b in combinations_with_replacement(remaining, 2)
            }
        )
    scored = materialize(scored.select(*CLOSURE_KEY, "analyser_id", "score"))
    return scored.dropna().withColumn(
        "is_anomaly", F.col("score") > ANOMALY_SCORE_THRESHOLD
    )


def _fit_channel_slopes(closures: Closures, min_timestamps: int) -> DataFrame:
    """Fit per-channel slopes for closures where each channel is finite at enough distinct times."""
    readings = closures.readings()
    eligible_closures = (
        readings.groupBy(*CLOSURE_KEY, "micros")
        .agg(*(F.bool_or(is_finite(name)).alias(name) for name in CHANNELS))
        .groupBy(*CLOSURE_KEY)
        .agg(F.least(*map(F.count_if, CHANNELS)).alias("times"))
        .filter(F.col("times") >= min_timestamps)
    )
    return (
        readings.groupBy(*CLOSURE_KEY)
        .agg(*(LineFit("elapsed", name).slope.alias(name) for name in CHANNELS))
        .join(eligible_closures, CLOSURE_KEY, "semi")
    )
