"""Test the machine learning models, evaluating them on holdout data."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lidwise.plans.flux.fluxes import ch4_fluxes
from lidwise.plans.models import classifier, gap_filling
from lidwise.plans.models import queries as models
from lidwise.plans.quality.screening import join_reviews_to_closures
from lidwise.schemas import CLOSURE_KEY
from lidwise.scratch import materialize
from lidwise.sources.tables import Trial
from tests.support import assert_tables_equal, collect_records, settings, run_sql_file


def test_classifier_meets_holdout_recall_threshold(spark, data_root, tmp_path):
    predictions = models.classify_closures(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).toPandas()
    labelled = predictions.dropna().assign(
        right=lambda df: df["label"] == df["predicted"]
    )
    recall = labelled[labelled["held_out"]].groupby("label")["right"].mean()
    assert (
        labelled["right"].mean() >= 0.8 and len(recall) == 4 and recall.mean() >= 0.75
    )
    [report_path] = tmp_path.glob("classifier-*/held_out_recall.json")
    assert json.loads(report_path.read_text()) == pytest.approx(recall.to_dict())
    assert (report_path.parent / "model").is_dir()


def test_classifier_uses_latest_verdict_without_holdout_leakage(
    spark, awkward_trial, tmp_path
):
    trial = Trial(spark, awkward_trial)
    reviews = trial.table("closure_reviews")
    classified_df = classifier.classify(trial.closures, reviews, str(tmp_path))

    sorted_reviews = sorted(
        collect_records(reviews), key=lambda review: review["review_id"]
    )
    expected = {}
    for closure in collect_records(run_sql_file("closures", awkward_trial)):
        chamber, start, end = (
            closure["chamber_id"],
            closure["active_start"],
            closure["active_end"],
        )
        chamber_reviews = [
            review for review in sorted_reviews if review["chamber_id"] == chamber
        ]
        closure_reviews = [
            review
            for review in chamber_reviews
            if start <= review["marked_time"] <= end
        ]
        verdicts = [
            (review["verdict"] or "").strip().lower() for review in closure_reviews
        ]
        labels = [
            None,
            *(verdict for verdict in verdicts if verdict in classifier.VERDICTS),
        ]
        expected[chamber, start] = (labels[-1], start.day % 4 == 0)
    actual = [tuple(row.values()) for row in collect_records(classified_df)]
    assert {row[:2]: row[2:4] for row in actual} == expected
    assert {row[4] for row in actual} <= set(classifier.VERDICTS)

    holdout_df = join_reviews_to_closures(trial.closures, reviews).where(
        "day(active_start) % 4 = 0"
    )
    assert not holdout_df.isEmpty()
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        reclassified_df = classifier.classify(
            trial.closures, reviews.join(holdout_df, "review_id", "anti"), str(tmp_path)
        )
    assert_tables_equal(reclassified_df.drop("label"), classified_df.drop("label"))


def test_gap_filling_beats_median_baseline_on_holdout_days(spark, data_root, tmp_path):
    daily_flux = models.gap_fill_daily_flux(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).toPandas()
    assert np.isfinite(daily_flux["modelled_flux"]).all()
    measured = daily_flux.dropna()
    holdout = measured.query("held_out")
    train_median = measured.query("not held_out")["measured_flux"].median()
    errors = {
        "days": len(holdout),
        "model_error": (holdout["measured_flux"] - holdout["modelled_flux"])
        .abs()
        .mean(),
        "median_error": (holdout["measured_flux"] - train_median).abs().mean(),
    }
    assert (
        errors["days"] >= 80 and errors["model_error"] <= 0.6 * errors["median_error"]
    )
    [report_path] = tmp_path.glob("gap-fill-*/held_out_errors.json")
    assert json.loads(report_path.read_text()) == pytest.approx(errors)


def test_gap_filling_covers_every_day_and_ignores_holdout_fluxes(spark, awkward_trial):
    trial = Trial(spark, awkward_trial)
    fluxes = materialize(ch4_fluxes(trial.closures, trial.chambers))
    tables = trial.plots, trial.table("soil_probes"), trial.table("weather")
    filled_df = gap_filling.fill_flux_gaps(fluxes, *tables)

    measured = (
        run_sql_file("ch4_fluxes", awkward_trial)
        .to_pandas()
        .merge(trial.plots.toPandas())
    )
    daily_means = measured.groupby(["plot_id", "flux_date"])["ch4_flux"].mean()
    expected = {
        (plot, day.date()): daily_means.get((plot, day.date()))
        for plot, dates in measured.groupby("plot_id")["flux_date"]
        for day in pd.date_range(dates.min(), dates.max())
    }
    rows = collect_records(filled_df)
    actual = {(row["plot_id"], row["flux_date"]): row["measured_flux"] for row in rows}
    assert actual == pytest.approx(expected)
    assert np.isfinite([row["modelled_flux"] for row in rows]).all()

    corrupted_df = fluxes.withColumn(
        "ch4_flux", F.expr("if(day(active_start) % 4 = 0, 1e6, ch4_flux)")
    )
    refilled_df = gap_filling.fill_flux_gaps(corrupted_df, *tables)
    assert_tables_equal(
        refilled_df.drop("measured_flux"), filled_df.drop("measured_flux")
    )


def test_clusters_are_compact_and_deterministic(spark, data_root):
    trial_dir = str(data_root / "sf0.01")
    clustered_df = models.cluster_closure_shapes(spark, trial_dir)
    rows = clustered_df.toPandas()
    shapes = pd.DataFrame(rows["shape"].tolist())
    centroid_offsets = shapes - shapes.groupby(rows["cluster_no"]).transform("mean")
    assert set(rows["cluster_no"]) == set(range(5))
    assert rows["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(centroid_offsets, axis=1)
    )
    assert (rows["distance"] ** 2).sum() <= 0.4 * (
        (shapes - shapes.mean()) ** 2
    ).sum().sum()
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_tables_equal(
            models.cluster_closure_shapes(spark, trial_dir), clustered_df
        )


def test_closure_shapes_match_reference_sql_on_edge_cases(spark, awkward_trial):
    shapes = models.cluster_closure_shapes(spark, awkward_trial).select(
        *CLOSURE_KEY, "shape"
    )
    assert_tables_equal(shapes, run_sql_file("closure_shapes", awkward_trial))


@pytest.mark.parametrize(
    "query",
    [
        models.saturation_curve_fit,
        models.robust_slopes,
        models.closure_change_points,
        models.light_response_fit,
        models.chamber_day_effects,
        models.bootstrap_treatment_flux,
        models.closure_anomaly_scores,
        models.cluster_closure_shapes,
        models.classify_closures,
        models.gap_fill_daily_flux,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_trial, query):
    assert query(spark, empty_trial).collect() == []
