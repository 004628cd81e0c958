"""Approximate aggregates using fixed-size sketches, which merge map-side regardless of skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import MINUTE, calendar_date, time_block
from lidwise.functions.numbers import finite, is_finite
from lidwise.functions.status import has_key, is_active
from lidwise.schemas import GASES

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_gas_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate gas percentiles by chamber and lid state. Rank error is about ``1 / accuracy``."""
    probabilities = F.lit(list(PERCENTILES.values()))
    sketches = [
        F.struct(
            F.lit(gas).alias("gas"),
            F.count(finite(gas)).alias("points"),
            F.percentile_approx(finite(gas), probabilities, accuracy).alias("found"),
        )
        for gas in GASES
    ]
    return (
        readings.filter("chamber_id IS NOT NULL AND chamber_status IS NOT NULL")
        .groupBy("chamber_id", is_active().alias("is_shut"))
        .agg(F.array(*sketches).alias("gases"))
        .select("chamber_id", "is_shut", F.inline("gases"))
        .filter("points > 0")
        .withColumns(
            {name: F.col("found")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("found")
    )


def estimate_coverage(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct chambers and chamber-minutes with valid CH4 by day, month and ``'all'``.

    Daily HyperLogLog sketches are merged into the longer spans. The error at 14 bits is about 0.8%.
    """
    distinct_exprs = {
        "chamber_count": F.col("chamber_id"),
        "chamber_minutes": F.xxhash64("chamber_id", time_block("reading_time", MINUTE)),
    }
    daily_sketches = (
        readings.filter(has_key() & is_finite("ch4"))
        .groupBy(calendar_date("reading_time").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(expr, precision_bits).alias(name)
                for name, expr in distinct_exprs.items()
            ),
        )
    )
    time_span_expr = (
        "explode(array(string(day), left(string(day), 7), 'all')) AS time_span"
    )
    return (
        daily_sketches.selectExpr("*", time_span_expr)
        .groupBy("time_span")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_exprs
            ),
        )
    )
