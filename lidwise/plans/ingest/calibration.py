"""Correct gas readings for analyser drift using span checks against certified reference gas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import clock_time, seconds, to_micros
from lidwise.functions.numbers import is_finite
from lidwise.functions.status import has_key
from lidwise.operators.intervals import join_overlapping_blocks, with_block
from lidwise.operators.series import LongSeries, RunningAggregate
from lidwise.schemas import GASES
from lidwise.scratch import materialize

_ANALYSER_HISTORY = LongSeries(["analyser_id"], "checked_at")


def calibrate(
    readings: DataFrame,
    chambers: DataFrame,
    span_checks: DataFrame,
    gases: list[str] = GASES,
) -> DataFrame:
    """Scale each gas by its analyser's factor at the reading's time, and add ``<gas>_factor``.

    The factor is linearly interpolated between checks, held constant before the first and after
    the last, and defaults to 1 without checks. Checks are first matched to each chamber's time
    blocks, so the readings are joined only once for all gases.
    """
    rows = with_block(readings.filter(has_key()), "reading_time")
    blocks = (
        rows.select("chamber_id", "block")
        .distinct()
        .join(chambers.select("chamber_id", "analyser_id"), "chamber_id")
    )
    intervals = join_overlapping_blocks(
        _build_calibration_intervals(span_checks, gases),
        blocks,
        ["analyser_id"],
        "valid_from",
        "valid_to",
    ).withColumnsRenamed({"chamber_id": "span_chamber", "block": "span_block"})
    join_condition = F.expr(
        "chamber_id = span_chamber AND block = span_block"
        " AND reading_time BETWEEN valid_from AND valid_to"
    )
    factors = {f"{gas}_factor": _calibration_factor(gas) for gas in gases}
    return (
        rows.join(intervals, join_condition, "left")
        .withColumn("micros", to_micros("reading_time"))
        .withColumns(factors)
        .withColumns({gas: F.col(gas) * F.col(f"{gas}_factor") for gas in gases})
        .select(*readings.columns, *factors)
    )


def _calibration_factor(gas: str) -> Column:
    before, after = f"{gas}_before", f"{gas}_after"
    fraction = f"(micros - {before}.micros) / ({after}.micros - {before}.micros)"
    interpolated = (
        f"{before}.factor + ({after}.factor - {before}.factor) * ({fraction})"
    )
    return F.expr(f"coalesce({interpolated}, {before}.factor, {after}.factor, 1)")


def _build_calibration_intervals(span_checks: DataFrame, gases: list[str]) -> DataFrame:
    """Build validity intervals for each analyser, with the previous and next check for each gas."""
    certified = F.col("certified")
    measured = F.col("measured")
    is_valid = (
        is_finite(certified) & is_finite(measured) & (certified > 0) & (measured > 0)
    )
    check = F.struct(
        to_micros("checked_at").alias("micros"),
        F.try_divide(certified, measured).alias("factor"),
    )
    checks = (
        span_checks.filter(is_valid & F.col("gas").isin(gases))
        .groupBy("analyser_id", "checked_at")
        .agg(
            *(
                F.max_by(check, F.when(F.col("gas") == gas, F.col("check_id"))).alias(
                    gas
                )
                for gas in gases
            )
        )
    )
    before_aggs = {f"{gas}_before": RunningAggregate(F.max, gas) for gas in gases}
    after_aggs = {
        f"{gas}_after": RunningAggregate(F.min, gas, backwards=True) for gas in gases
    }
    filled = _ANALYSER_HISTORY.with_running(checks, **before_aggs, **after_aggs)
    # Read twice below. Materialize it so a task does not hold the sort buffers of both branches.
    timeline = materialize(
        _ANALYSER_HISTORY.with_neighbours(filled, "checked_at", *after_aggs)
    )
    one_microsecond = seconds(1e-6)
    max_timestamp = clock_time("9999-12-31 23:59:59.999999")
    from_each_check = timeline.select(
        "analyser_id",
        F.col("checked_at").alias("valid_from"),
        F.coalesce(F.col("next.checked_at") - one_microsecond, max_timestamp).alias(
            "valid_to"
        ),
        *before_aggs,
        *(f"next.{name}" for name in after_aggs),
    )
    until_first_check = timeline.filter("previous IS NULL").select(
        "analyser_id",
        clock_time("0001-01-01").alias("valid_from"),
        (F.col("checked_at") - one_microsecond).alias("valid_to"),
        *after_aggs,
    )
    return from_each_check.unionByName(until_first_check, allowMissingColumns=True)
