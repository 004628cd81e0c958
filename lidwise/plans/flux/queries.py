"""Flux jobs over a directory of tables. CH4 and N2O are in nmol/m2/s, CO2 in micromol/m2/s."""

from pyspark.sql import DataFrame, SparkSession

from lidwise.plans.flux import conditions, fluxes, reports
from lidwise.plans.flux.fluxes import ch4_fluxes
from lidwise.scratch import create_scratch_folder
from lidwise.sinks.store import Store
from lidwise.sources.tables import Trial


def gas_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of change of CH4, CO2 and N2O in each closure, with goodness of fit."""
    return fluxes.gas_slopes(Trial(spark, data_dir).closures)


def closure_fluxes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store each closure's three fluxes, in a scratch folder by default, and return the table."""
    trial = Trial(spark, data_dir)
    store = Store(spark, store_dir or create_scratch_folder(spark, "store"))
    fluxes.store_fluxes(store, fluxes.closure_fluxes(trial.closures, trial.chambers))
    return store.read(fluxes.FLUXES)


def flux_detection_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each flux exceeds its detection limit; small N2O fluxes often do not."""
    trial = Trial(spark, data_dir)
    return fluxes.compute_detection_limits(trial.closures, trial.chambers)


def dry_air_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closure's CH4 flux corrected for dilution by water vapour."""
    trial = Trial(spark, data_dir)
    return fluxes.dry_air_flux(trial.closures, trial.chambers)


def best_linear_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closure's one-minute window with the best linear CH4 fit, and its slope."""
    return fluxes.best_linear_window(Trial(spark, data_dir).closures)


def resample_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample CH4 to a five-second grid to compare loggers with different sampling rates."""
    return fluxes.resample(Trial(spark, data_dir).closures)


def daily_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plot's daily CH4 flux, with the standard error across its chambers."""
    trial = Trial(spark, data_dir)
    return reports.daily_flux(ch4_fluxes(trial.closures, trial.chambers))


def diurnal_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's CH4 flux by hour of day."""
    trial = Trial(spark, data_dir)
    return reports.diurnal_flux(ch4_fluxes(trial.closures, trial.chambers), trial.plots)


def seasonal_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate each plot's CH4 flux over its growing season."""
    trial = Trial(spark, data_dir)
    return reports.seasonal_emissions(
        ch4_fluxes(trial.closures, trial.chambers), trial.plots
    )


def treatment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CH4 flux under each water treatment with the flooded control at the same site."""
    trial = Trial(spark, data_dir)
    return reports.treatment_effects(
        ch4_fluxes(trial.closures, trial.chambers), trial.plots
    )


def warming_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plot's combined seasonal CH4 and N2O emissions as CO2 equivalents."""
    trial = Trial(spark, data_dir)
    ch4_n2o_fluxes = fluxes.closure_fluxes(
        trial.closures, trial.chambers, ["ch4", "n2o"]
    )
    return reports.warming_potential(ch4_n2o_fluxes, trial.plots)


def flux_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up CH4 flux by site, treatment and month, with subtotals and a grand total."""
    trial = Trial(spark, data_dir)
    return reports.flux_rollup(ch4_fluxes(trial.closures, trial.chambers), trial.plots)


def hot_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closures whose CH4 flux is a high outlier for their plot."""
    trial = Trial(spark, data_dir)
    return reports.hot_moments(ch4_fluxes(trial.closures, trial.chambers))


def flux_with_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closure's CH4 flux with the latest soil and weather measurements."""
    trial = Trial(spark, data_dir)
    return conditions.flux_with_conditions(
        ch4_fluxes(trial.closures, trial.chambers),
        trial.plots,
        trial.table("soil_probes"),
        trial.table("weather"),
    )


def flux_after_field_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize CH4 flux by day for the three weeks after draining, flooding or fertilising."""
    trial = Trial(spark, data_dir)
    return conditions.flux_after_field_work(
        ch4_fluxes(trial.closures, trial.chambers), trial.table("field_log")
    )
