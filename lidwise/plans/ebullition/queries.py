"""Entry points that run the ebullition jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from lidwise.plans.ebullition import bubbles
from lidwise.sources.tables import Trial


def bubble_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and magnitude of sudden CH4 jumps within closures."""
    return bubbles.bubble_events(Trial(spark, data_dir).closures)


def bubble_free_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closure's diffusive CH4 slope, fitted to its longest bubble-free segment."""
    return bubbles.bubble_free_slopes(Trial(spark, data_dir).closures)


def ebullition_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each closure's CH4 flux into diffusive and bubble components."""
    trial = Trial(spark, data_dir)
    return bubbles.split_fluxes(trial.closures, trial.chambers).drop("plot_id")


def ebullition_share_by_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each plot's CH4 emission that is due to ebullition."""
    trial = Trial(spark, data_dir)
    return bubbles.share_by_plot(bubbles.split_fluxes(trial.closures, trial.chambers))


def ebullition_by_pressure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of ebullition by site and air pressure trend."""
    trial = Trial(spark, data_dir)
    return bubbles.bubbling_by_pressure_trend(
        trial.closures, trial.chambers, trial.plots, trial.table("weather")
    )
