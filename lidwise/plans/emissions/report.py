"""Estimate each plot's seasonal CH4 emission from raw readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import seconds_between
from lidwise.functions.gas import KG_PER_HA_DAY, WARMING_POTENTIAL
from lidwise.operators.closures import Closures
from lidwise.plans.ebullition.bubbles import split_fluxes
from lidwise.plans.flux.reports import flux_date, per_tonne_of_grain
from lidwise.plans.ingest.calibration import calibrate
from lidwise.plans.ingest.corrections import apply_fixes, dedupe_readings
from lidwise.plans.models.gap_filling import (
    PLOT_DAY_KEY,
    build_daily_features,
    add_modelled_flux,
)
from lidwise.plans.quality.screening import (
    MAX_SECONDS,
    find_conflicting_closures,
    disturbed_closures,
    flag_closure_quality,
)
from lidwise.plans.quality.sensors import spike_readings
from lidwise.schemas import CLOSURE_KEY, READING_KEY
from lidwise.scratch import use_high_compression, materialize, materialize_result
from lidwise.tasks import limit_task_size

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def clean_readings(
    readings: DataFrame, fixes: DataFrame, chambers: DataFrame, span_checks: DataFrame
) -> DataFrame:
    """Correct, deduplicate, calibrate and despike readings, keeping the columns CH4 flux needs.

    CH4 is set to null at spikes, whose rising edge would otherwise be detected as a bubble.
    """
    required_cols = [*READING_KEY, "chamber_status", "chamber_tc", "ps01"]

    def build_cleaned_readings() -> DataFrame:
        corrected = dedupe_readings(apply_fixes(readings, fixes))
        corrected = materialize(corrected.select(*required_cols, "ch4"))
        calibrated = calibrate(corrected, chambers, span_checks, ["ch4"])
        calibrated = materialize(calibrated.select(corrected.columns))
        spikes = materialize(
            spike_readings(calibrated).select(*READING_KEY, "local_median")
        )
        return (
            calibrated.join(spikes, READING_KEY, "left")
            .withColumn("ch4", F.expr("if(local_median IS NULL, ch4, NULL)"))
            .select(*required_cols, "ch4")
        )

    spark = readings.sparkSession
    with limit_task_size(spark, readings.count()), use_high_compression(spark):
        return materialize_result(spark, build_cleaned_readings)


def screened_fluxes(
    closures: Closures, chambers: DataFrame, field_log: DataFrame
) -> DataFrame:
    """Return every closure on a plot with its total and bubble flux and any ``rejection`` reason.

    Closures are not rejected for a poor linear fit: bubbles and small fluxes both cause one, and
    excluding those closures would bias the seasonal total.
    """
    periods = closures.stored().periods()
    disturbed = disturbed_closures(periods, chambers, field_log).select(
        *CLOSURE_KEY, "entries"
    )
    # Closures merged across missing readings would falsely overlap every closure in the gap.
    valid_periods = periods.filter(
        seconds_between("active_start", "active_end") <= MAX_SECONDS
    )
    conflicts = find_conflicting_closures(valid_periods, chambers).withColumn(
        "is_mixed", F.lit(True)
    )
    # Materialize so that the tasks sorting the readings do not also run the joins below.
    fluxes = materialize(split_fluxes(closures, chambers).drop("plot_id"))
    rejection_sql = """CASE
        WHEN quality NOT IN ('ok', 'poor_fit') THEN quality
        WHEN total_flux IS NULL THEN 'no_flux'
        WHEN entries > 0 THEN 'disturbed'
        WHEN is_mixed THEN 'mixed_air'
    END AS rejection"""
    return (
        flag_closure_quality(closures)
        .join(chambers.select("chamber_id", "plot_id").dropna(), "chamber_id")
        .join(fluxes, CLOSURE_KEY, "left")
        .join(disturbed, CLOSURE_KEY, "left")
        .join(conflicts, CLOSURE_KEY, "left")
        .selectExpr(*CLOSURE_KEY, "plot_id", "total_flux", "bubble_flux", rejection_sql)
    )


def estimate_seasonal_totals(
    screened: DataFrame, plots: DataFrame, soil_probes: DataFrame, weather: DataFrame
) -> DataFrame:
    """Estimate each plot's seasonal diffusive and bubble CH4, with a 95% interval for the total.

    The season runs from planting to harvest, falling back to the first or last measured day where
    those are unknown. Days without a measured flux are gap-filled by the model. The interval covers
    day-to-day variability and the model's plot-level error, not chamber size or calibration errors.
    A plot without a measured day in its season gets no estimate. The CO2 equivalents cover CH4
    only; ``warming_potential`` adds N2O.
    """
    measured = materialize(
        screened.groupBy("plot_id", flux_date()).agg(
            F.expr("count_if(rejection IS NULL) AS closures_used"),
            F.expr("count(rejection) AS closures_rejected"),
            F.expr("avg(total_flux) FILTER (WHERE rejection IS NULL) AS measured_flux"),
            F.expr("avg(bubble_flux) FILTER (WHERE rejection IS NULL) AS bubble_flux"),
        )
    )
    date_ranges = measured.groupBy("plot_id").agg(
        F.min("flux_date").alias("first_day"), F.max("flux_date").alias("last_day")
    )
    seasons = plots.join(date_ranges, "plot_id", "left").withColumns(
        {
            "first_day": F.coalesce("planted_on", "first_day"),
            "last_day": F.coalesce("harvested_on", "last_day"),
        }
    )
    days = build_daily_features(seasons, soil_probes, weather).join(
        measured, PLOT_DAY_KEY, "left"
    )
    to_kg = KG_PER_HA_DAY["ch4"]
    level_error = "sum(if(measured_flux IS NULL, flux * level_error, 0))"
    totals = (
        add_modelled_flux(days, F.col("measured_flux"))
        .withColumn("flux", F.coalesce("measured_flux", "expected_flux"))
        .groupBy("plot_id")
        .agg(
            F.sum("closures_used").alias("closures_used"),
            F.sum("closures_rejected").alias("closures_rejected"),
            F.count("*").alias("season_days"),
            F.count("measured_flux").alias("measured_days"),
            F.expr(
                f"if(count(measured_flux) > 0, sum(flux) * {to_kg}, NULL) AS ch4_kg_ha"
            ),
            F.expr(
                f"sqrt(pow({level_error}, 2) + sum(pow(flux * day_error, 2))) * {to_kg} AS error"
            ),
            F.expr("try_divide(sum(bubble_flux), sum(measured_flux)) AS bubble_share"),
        )
    )
    count_cols = ["closures_used", "closures_rejected", "season_days", "measured_days"]
    total_ch4 = F.col("ch4_kg_ha")
    bubble_ch4 = total_ch4 * F.expr("least(greatest(bubble_share, 0), 1)")
    co2e = total_ch4 * WARMING_POTENTIAL["ch4"]
    return (
        seasons.join(totals, "plot_id", "left")
        .fillna(0, count_cols)
        .select(
            "plot_id",
            "site_id",
            "treatment",
            F.col("first_day").alias("season_start"),
            F.col("last_day").alias("season_end"),
            *count_cols,
            total_ch4,
            (total_ch4 - _Z_95 * F.col("error")).alias("ch4_kg_ha_low"),
            (total_ch4 + _Z_95 * F.col("error")).alias("ch4_kg_ha_high"),
            (total_ch4 - bubble_ch4).alias("diffusive_kg_ha"),
            bubble_ch4.alias("bubble_kg_ha"),
            co2e.alias("ch4_co2e_kg_ha"),
            per_tonne_of_grain(co2e).alias("ch4_co2e_kg_t"),
        )
    )
