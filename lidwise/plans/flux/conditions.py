"""As-of joins of closure fluxes to soil measurements, weather and field work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    calendar_date,
    micros_between,
)
from lidwise.functions.labels import normalize_label
from lidwise.functions.numbers import floor_div
from lidwise.operators.intervals import as_of_join
from lidwise.schemas import CLOSURE_KEY

WATER_AND_NUTRIENT_ACTIVITIES = ["drain", "flood", "fertilise"]


def add_soil_conditions(
    fluxes: DataFrame, soil_probes: DataFrame, max_age_seconds: int = DAY
) -> DataFrame:
    """Add the plot's latest ``water_cm`` and ``soil_tc`` measured within ``max_age_seconds``."""
    return as_of_join(
        fluxes, soil_probes, ["plot_id"], "active_start", "measured_at", max_age_seconds
    )


def flux_with_conditions(
    fluxes: DataFrame, plots: DataFrame, soil_probes: DataFrame, weather: DataFrame
) -> DataFrame:
    """Enrich each flux with the latest soil and weather measurements and the crop age."""
    crop_days = F.datediff(calendar_date("active_start"), "planted_on").cast("bigint")
    with_plots = fluxes.join(plots, "plot_id", "left").select(
        *CLOSURE_KEY, "ch4_flux", "plot_id", "site_id", crop_days.alias("crop_days")
    )
    site_weather = weather.select("site_id", "observed_at", "air_tc", "pressure_hpa")
    with_soil = add_soil_conditions(with_plots, soil_probes)
    return as_of_join(
        with_soil, site_weather, ["site_id"], "active_start", "observed_at", 2 * HOUR
    ).select(
        *CLOSURE_KEY,
        "ch4_flux",
        "water_cm",
        "soil_tc",
        "air_tc",
        "pressure_hpa",
        "crop_days"
    )


def flux_after_field_work(
    fluxes: DataFrame, field_log: DataFrame, days: int = 21
) -> DataFrame:
    """Compute mean flux by whole days since a plot was last drained, flooded or fertilised."""
    activities = field_log.select(
        "plot_id", normalize_label("activity").alias("activity"), "started_at"
    ).filter(F.col("activity").isin(WATER_AND_NUTRIENT_ACTIVITIES))
    exploded_fluxes = fluxes.select("plot_id", "active_start", "ch4_flux").withColumn(
        "activity", F.explode(F.lit(WATER_AND_NUTRIENT_ACTIVITIES))
    )
    days_since = floor_div(
        micros_between("started_at", "active_start"), DAY * MICROS_PER_SECOND
    )
    return (
        as_of_join(
            exploded_fluxes,
            activities,
            ["plot_id", "activity"],
            "active_start",
            "started_at",
            days * DAY,
        )
        .filter(days_since < days)
        .groupBy("activity", days_since.cast("int").alias("days_since"))
        .agg(
            F.count("*").alias("closures"),
            F.count_distinct("plot_id").alias("plot_count"),
            F.avg("ch4_flux").alias("mean_flux"),
        )
    )
