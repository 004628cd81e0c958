"""Detect sensor and logger faults in the readings, regardless of lid state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidwise.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    calendar_date,
    month_start,
    seconds_between,
    to_micros,
)
from lidwise.functions.numbers import finite, floor_div, is_finite, varies
from lidwise.functions.regression import LineFit
from lidwise.functions.status import has_key
from lidwise.operators.intervals import with_block
from lidwise.operators.moments import merge_line_fits, moment_aggs
from lidwise.operators.series import LongSeries, RunningAggregate
from lidwise.operators.stretches import find_constant_runs
from lidwise.schemas import READING_KEY, VALUE_COLUMNS
from lidwise.settings import BLOCK_SECONDS

# Sentinel value that loggers write when a sensor gives no signal.
NO_SIGNAL = -9999

# Channels whose values always fluctuate on a working sensor.
STUCK_CHECK_CHANNELS = ["chamber_tc", "ch4", "co2", "n2o", "ps01"]


def channel_profile(readings: DataFrame) -> DataFrame:
    """Profile missing values, no-signal codes, range, mean and stddev per chamber and channel."""

    def build_profile(channel: str) -> Column:
        value = F.col(channel)
        finite_count = F.count(finite(value))
        valid_value = F.when(is_finite(value) & (value != NO_SIGNAL), value)
        valid_count = F.count(valid_value)
        return F.struct(
            F.lit(channel).alias("channel"),
            (F.count("*") - F.count(value)).alias("null_count"),
            (F.count(value) - finite_count).alias("non_finite_count"),
            (finite_count - valid_count).alias("no_signal_count"),
            valid_count.alias("good_count"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
            F.avg(valid_value).alias("mean_value"),
            (F.stddev_samp(valid_value) * varies(valid_value).cast("int")).alias(
                "sd_value"
            ),
        )

    return (
        readings.filter("chamber_id IS NOT NULL")
        .groupBy("chamber_id")
        .agg(F.array(*map(build_profile, VALUE_COLUMNS)).alias("profiles"))
        .select("chamber_id", F.inline("profiles"))
    )


def stuck_sensors(readings: DataFrame, min_points: int = 10) -> DataFrame:
    """Find runs in which a channel has exactly the same value at ``min_points`` or more timestamps.

    Each timestamp uses its minimum finite value. Gaps and timestamps with no finite value do not
    end a run.
    """
    points = (
        readings.filter(has_key())
        .groupBy(*READING_KEY)
        .agg(
            *(F.min(finite(channel)).alias(channel) for channel in STUCK_CHECK_CHANNELS)
        )
    )
    # Repartition before the unpivot to shuffle one row per timestamp instead of one per channel.
    unpivoted_df = (
        with_block(points, "reading_time")
        .repartition("chamber_id", "block")
        .select(
            *READING_KEY,
            "block",
            F.posexplode(F.array(*STUCK_CHECK_CHANNELS)).alias("channel_no", "point"),
        )
        .filter("point IS NOT NULL")
    )
    keys = ["chamber_id", "channel_no"]
    return find_constant_runs(
        unpivoted_df, keys, "reading_time", F.col("point"), min_points
    ).select(
        "chamber_id",
        F.lit(STUCK_CHECK_CHANNELS)[F.col("channel_no")].alias("channel"),
        F.col("first").alias("first_time"),
        F.col("last").alias("last_time"),
        F.col("rows").alias("points"),
        F.col("value").alias("stuck_value"),
    )


def spike_readings(
    readings: DataFrame,
    radius_seconds: int = 10,
    min_points: int = 5,
    min_ppb: float = 50,
    min_mads: float = 6,
) -> DataFrame:
    """Detect CH4 outliers with a Hampel filter over ``radius_seconds`` on either side of a point.

    A spike differs from the rolling median by more than both ``min_ppb`` and ``min_mads`` median
    absolute deviations. Points near a time block boundary are replicated to the adjacent block, so
    each block can be filtered independently.
    """
    width = BLOCK_SECONDS.get(readings.sparkSession) * MICROS_PER_SECOND
    radius = radius_seconds * MICROS_PER_SECOND
    micros = F.col("micros")
    blocks = F.sequence(
        floor_div(micros - radius, width), floor_div(micros + radius, width)
    )
    window = (
        Window.partitionBy("chamber_id", "block")
        .orderBy(micros)
        .rangeBetween(-radius, radius)
    )
    max_deviation = F.expr("greatest(ch4 - array_min(nearby), array_max(nearby) - ch4)")
    deviation = F.expr("abs(ch4 - local_median)")
    return (
        readings.filter(has_key() & is_finite("ch4"))
        .groupBy(*READING_KEY)
        .agg(F.max("ch4").alias("ch4"))
        .withColumn("micros", to_micros("reading_time"))
        .withColumn("block", F.explode(blocks))
        .withColumn("nearby", F.collect_list("ch4").over(window))
        .filter(
            (F.col("block") == floor_div(micros, width))
            & (F.size("nearby") >= min_points)
        )
        .filter(max_deviation > min_ppb)
        .transform(_add_array_median, "nearby", "local_median")
        .filter(deviation > min_ppb)
        .transform(
            _add_array_median,
            "transform(nearby, v -> abs(v - local_median))",
            "local_mad",
        )
        .filter(deviation > min_mads * F.col("local_mad"))
        .select(*READING_KEY, "ch4", "local_median", "local_mad")
    )


def _add_array_median(rows: DataFrame, values: str, name: str) -> DataFrame:
    """Add an array's median. The explode stops Catalyst from inlining the sort into each filter."""
    median_expr = (
        "(ordered[(size(ordered) - 1) >> 1] + ordered[size(ordered) >> 1]) / 2"
    )
    with_sorted_array = rows.selectExpr(
        "*", f"explode(array(sort_array({values}))) AS ordered"
    )
    return with_sorted_array.selectExpr(*rows.columns, f"{median_expr} AS {name}")


def water_vapour_agreement(readings: DataFrame, chambers: DataFrame) -> DataFrame:
    """Compute monthly bias, RMSE, gain and correlation between each analyser's vapour channels.

    Readings are pre-aggregated by chamber before the join to avoid shuffling the raw rows.
    """
    x, y = F.col("h2o_li7810"), F.col("h2o_li7820")
    chamber_stats = (
        readings.filter(has_key() & is_finite(x) & is_finite(y) & (x >= 0) & (y >= 0))
        .groupBy("chamber_id", month_start("reading_time").alias("month_start"))
        .agg(
            *moment_aggs(LineFit(x, y)),
            F.sum(y - x).alias("errors"),
            F.sum((y - x) * (y - x)).alias("squares"),
        )
        .join(chambers.select("chamber_id", "analyser_id").dropna(), "chamber_id")
    )
    keys = ["analyser_id", "month_start"]
    sums = (F.sum(name).alias(name) for name in ("errors", "squares"))
    return merge_line_fits(
        chamber_stats, LongSeries(keys, "month_start"), *sums
    ).selectExpr(
        *keys,
        "points AS pairs",
        "errors / points AS bias",
        "sqrt(squares / points) AS rmse",
        "slope AS gain",
        "sign(slope) * sqrt(r2) AS correlation",
    )


def summarize_late_arrivals(
    readings: DataFrame, late_after_seconds: int = DAY
) -> DataFrame:
    """Report late and out-of-order readings per chamber and load date.

    A reading is out of order if a later reading of its chamber was loaded strictly before it.
    """
    valid_df = readings.filter(has_key())
    load_key = ["chamber_id", "loaded_at"]
    load_series = LongSeries(["chamber_id"], "loaded_at")
    loads = valid_df.groupBy(*load_key).agg(F.max("reading_time").alias("newest"))
    high_watermarks = load_series.with_running(
        load_series.with_neighbours(loads, "newest"),
        newest_before=RunningAggregate(F.max, "previous.newest"),
    )
    delay = seconds_between("reading_time", "loaded_at")
    return (
        valid_df.join(high_watermarks.select(*load_key, "newest_before"), load_key)
        .groupBy("chamber_id", calendar_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay > late_after_seconds).alias("late_rows"),
            F.count_if(F.col("reading_time") < F.col("newest_before")).alias(
                "out_of_order_rows"
            ),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
