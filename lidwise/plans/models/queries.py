"""Modelling jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lidwise.plans.flux.fluxes import ch4_fluxes, closure_fluxes
from lidwise.plans.models import (
    anomalies,
    bootstrap,
    classifier,
    closure_curves,
    effects,
    gap_filling,
    responses,
    shapes,
)
from lidwise.plans.models.thresholds import score_thresholds
from lidwise.scratch import create_scratch_folder
from lidwise.sources.tables import Trial


def saturation_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each closure's initial CH4 slope by fitting a saturation curve."""
    return closure_curves.fit_saturation_curves(Trial(spark, data_dir).closures)


def robust_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each closure's CH4 slope with a regression that is robust to spikes."""
    return closure_curves.robust_slopes(Trial(spark, data_dir).closures)


def closure_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each closure's CH4 curve into linear segments to locate bubbles and leaks."""
    return closure_curves.detect_change_points(Trial(spark, data_dir).closures)


def light_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each plot's CO2 light response curve, separating respiration from photosynthesis."""
    trial = Trial(spark, data_dir)
    return responses.fit_light_response(
        closure_fluxes(trial.closures, trial.chambers, ["co2"])
    )


def temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of soil temperature and water level on CH4 flux for each treatment."""
    trial = Trial(spark, data_dir)
    return responses.temperature_sensitivity(
        ch4_fluxes(trial.closures, trial.chambers),
        trial.plots,
        trial.table("soil_probes"),
    )


def chamber_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each chamber's effect on CH4 flux, controlling for the day of measurement."""
    trial = Trial(spark, data_dir)
    return effects.fit_chamber_day_effects(
        ch4_fluxes(trial.closures, trial.chambers), trial.plots
    )


def bootstrap_treatment_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each water treatment's mean CH4 flux with a 95% bootstrap confidence interval."""
    trial = Trial(spark, data_dir)
    return bootstrap.bootstrap_treatment_intervals(
        ch4_fluxes(trial.closures, trial.chambers), trial.plots
    )


def closure_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each closure's anomaly score relative to closures from the same analyser."""
    trial = Trial(spark, data_dir)
    return anomalies.compute_anomaly_scores(trial.closures, trial.chambers)


def cluster_closure_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster closures by the shape of their CH4 curve."""
    return shapes.cluster_shapes(Trial(spark, data_dir).closures)


def classify_closures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every closure as clean, bubble, leak or noisy with a model trained on reviews.

    The model and its holdout recall are saved under ``output_dir``, by default a scratch folder.
    """
    trial = Trial(spark, data_dir)
    models_dir = output_dir or create_scratch_folder(spark, "models")
    return classifier.classify(
        trial.closures, trial.table("closure_reviews"), models_dir
    )


def gap_fill_daily_flux(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily CH4 flux for every plot, including days without measurements.

    The holdout error is saved under ``output_dir``, by default a scratch folder.
    """
    trial = Trial(spark, data_dir)
    filled = gap_filling.fill_flux_gaps(
        ch4_fluxes(trial.closures, trial.chambers),
        trial.plots,
        trial.table("soil_probes"),
        trial.table("weather"),
    )
    gap_filling.report_holdout_errors(
        filled, output_dir or create_scratch_folder(spark, "models")
    )
    return filled


def tune_bubble_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate bubble detection against the review labels at each integer jump threshold."""
    trial = Trial(spark, data_dir)
    return score_thresholds(trial.closures, trial.table("closure_reviews"))
