"""Test model fits that SQL cannot express against brute-force NumPy references."""

import numpy as np
import pandas as pd
import pytest

from lidwise.operators.closures import Closures
from lidwise.operators.curves import fit_curves
from lidwise.operators.robust import fit_huber_lines
from lidwise.operators.segments import Segmenter, segment_series, segment_small_series
from lidwise.plans.models import queries as models
from lidwise.plans.models.anomalies import compute_anomaly_scores
from lidwise.plans.models.closure_curves import (
    SATURATION_CURVE,
    robust_slopes,
    fit_saturation_curves,
)
from lidwise.schemas import CLOSURE_KEY
from lidwise.settings import MAX_GROUP_ROWS
from tests.support import make_df, make_reading, collect_records, settings, run_sql_file


@pytest.fixture(params=["field data", "awkward data in large groups"])
def trial(request, spark, data_root, awkward_trial):
    if request.param == "field data":
        yield str(data_root / "sf0.001")
    else:
        with settings(spark, {MAX_GROUP_ROWS.key: 100}):
            yield awkward_trial


def index_by_closure(df) -> dict[tuple, dict]:
    return {
        (row["chamber_id"], row["active_start"]): row for row in collect_records(df)
    }


def get_ch4_curves(trial_dir: str) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    readings = run_sql_file("closure_readings", trial_dir).to_pandas()
    return {
        key: (curve["elapsed"].to_numpy(), curve["ch4"].to_numpy())
        for key, curve in readings[np.isfinite(readings["ch4"])].groupby(CLOSURE_KEY)
        if curve["elapsed"].nunique() >= 10
    }


def min_linear_fit_rmse(bases: np.ndarray, y: np.ndarray) -> float:
    """Return the lowest RMSE among the linear fits of ``y`` on each row of ``bases``."""
    bases = bases - bases.mean(axis=1, keepdims=True)
    y = y - y.mean()
    slopes = bases @ y / np.maximum((bases**2).sum(axis=1), 1e-30)
    return np.sqrt(((y - slopes[:, None] * bases) ** 2).mean(axis=1).min())


def assert_optimal_saturation_fit(x, y, intercept, slope, rate, rmse):
    assert 0.0001 <= rate <= 0.1
    fitted = intercept + slope * (1 - np.exp(-rate * x)) / rate
    assert rmse == pytest.approx(
        np.sqrt(np.mean((y - fitted) ** 2)), rel=1e-6, abs=1e-8
    )
    rate_grid = np.geomspace(0.0001, 0.1, 1_000)[:, None]
    assert rmse <= min_linear_fit_rmse(1 - np.exp(-rate_grid * x), y) * 1.0001 + 1e-7


def test_saturation_curves(spark, trial):
    fits = index_by_closure(models.saturation_curve_fit(spark, trial))
    curves = get_ch4_curves(trial)
    assert fits.keys() == curves.keys()
    for key, (x, y) in curves.items():
        _, _, point_count, *parameters = fits[key].values()
        assert point_count == len(x)
        assert_optimal_saturation_fit(x - x.min(), y, *parameters)


def create_points_df(spark, *curves):
    frames = [
        pd.DataFrame({"group": n, "x": x, "y": y}) for n, (x, y) in enumerate(curves)
    ]
    return spark.createDataFrame(pd.concat(frames, ignore_index=True))


def test_dense_and_noiseless_curves(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([[0], rng.uniform(0, 400, 3_000), rng.uniform(400, 402, 9_000)])
    exact = 2_000 + 7 * (1 - np.exp(-0.0123 * x)) / 0.0123
    curves = [(x, exact), (x, exact + rng.normal(size=len(x)))]
    for row in collect_records(
        fit_curves(create_points_df(spark, *curves), ["group"], SATURATION_CURVE)
    ):
        group, point_count, *parameters = row.values()
        assert point_count == len(x)
        assert_optimal_saturation_fit(*curves[group], *parameters)
        assert group or row["rmse"] < 1e-6


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 2, abs_residuals**2 / 2, 2 * abs_residuals - 2
    ).sum()


def assert_optimal_huber_fit(x, y, fit: dict):
    assert fit["points"] == len(x)
    loss = huber_loss(y - fit["intercept"] - fit["slope"] * x)
    assert fit["loss"] == pytest.approx(loss, rel=1e-7, abs=1e-8)
    residuals = np.zeros(len(x))
    for _ in range(300):
        weights = np.sqrt(2 / np.maximum(np.abs(residuals), 2))
        residuals = y - np.polyval(np.polyfit(x, y, 1, w=weights), x)
    assert loss <= huber_loss(residuals) * 1.0001 + 1e-6


def test_robust_slopes(spark, trial):
    fits = index_by_closure(models.robust_slopes(spark, trial))
    curves = get_ch4_curves(trial)
    assert fits.keys() == curves.keys()
    for key, curve in curves.items():
        assert_optimal_huber_fit(*curve, fits[key])


def test_huber_fit_handles_large_groups_with_steps_and_leverage_points(spark):
    rng = np.random.default_rng(2)
    x = np.arange(20_000) / 10
    y = 2_000 + 0.5 * x + rng.standard_cauchy(len(x))
    curves = [
        (x, y),
        (x, y + 400 * (x > 700)),
        (np.append(x, 5e6), np.append(y, 2_000)),
    ]
    for fit in collect_records(
        fit_huber_lines(create_points_df(spark, *curves), ["group"], delta=2)
    ):
        assert_optimal_huber_fit(*curves[fit["group"]], fit)


def segment_cost(x: np.ndarray, y: np.ndarray) -> float:
    dx, dy = x - x.mean(), y - y.mean()
    return 1_000 + ((dy - dx * (dx @ dy) / (dx @ dx)) ** 2).sum()


def assert_optimal_segmentation(x, y, cost, starts):
    min_cost = [0.0] + [np.inf] * len(x)
    for end in range(5, len(x) + 1):
        min_cost[end] = min(
            min_cost[i] + segment_cost(x[i:end], y[i:end]) for i in range(end - 4)
        )
    assert cost == pytest.approx(min_cost[-1], rel=1e-7)
    assert starts[0] == x[0] and set(starts) <= set(x)
    split_indices = np.searchsorted(x, starts[1:])
    segments = list(zip(np.split(x, split_indices), np.split(y, split_indices)))
    assert min(len(segment_x) for segment_x, _ in segments) >= 5
    assert cost == pytest.approx(
        sum(segment_cost(*segment) for segment in segments), rel=1e-7
    )


def test_change_points(spark, trial):
    results = index_by_closure(models.closure_change_points(spark, trial))
    points = run_sql_file("ch4_points", trial).to_pandas().sort_values("point_time")
    curves = {
        key: curve for key, curve in points.groupby(CLOSURE_KEY) if len(curve) >= 5
    }
    assert results.keys() == curves.keys()
    for key, curve in curves.items():
        first_time = curve["point_time"].iloc[0]
        x = (curve["point_time"] - first_time).dt.total_seconds().to_numpy()
        starts = [
            (time - first_time).total_seconds() for time in results[key]["piece_starts"]
        ]
        assert results[key]["points"] == len(x)
        assert_optimal_segmentation(
            x, curve["ch4"].to_numpy(), results[key]["cost"], starts
        )


def test_segments_spanning_chunks_and_chunks_shorter_than_a_segment(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([[-900, -500], np.arange(240), [700, 1_000, 1_001]]).astype(
        float
    )
    line = 2_000 + 0.3 * x + rng.normal(size=len(x))
    curves = [(x, line), (x, line + 200 * np.cumsum(rng.random(len(x)) < 0.04))]
    with settings(spark, {MAX_GROUP_ROWS.key: 80}):
        results = collect_records(
            segment_series(
                create_points_df(spark, *curves), ["group"], Segmenter(1_000, 5)
            )
        )
    assert len(results) == 2
    for result in results:
        assert_optimal_segmentation(
            *curves[result["group"]], result["cost"], result["starts"]
        )


def test_long_linear_series_splits_only_at_step_change(spark):
    x = np.arange(50_000.0)
    y = (
        2_000
        + 0.3 * x
        + np.random.default_rng(6).normal(size=len(x))
        + 90 * (x >= 49_000)
    )
    [result] = collect_records(
        segment_small_series(
            create_points_df(spark, (x, y)), ["group"], Segmenter(1_000, 5)
        )
    )
    assert result["starts"] == [0, 49_000]
    segments = zip(np.split(x, [49_000]), np.split(y, [49_000]))
    assert result["cost"] == pytest.approx(
        sum(segment_cost(*segment) for segment in segments), rel=1e-6
    )


def test_segmentation_matches_unpruned_search_on_gradual_curves_and_small_steps(spark):
    x = np.arange(2_500.0)
    noise = np.random.default_rng(7).normal(size=len(x))
    curves = [
        (x, noise + signal)
        for signal in (6e-6 * x**2, 4 * np.sin(x / 300), 4 * (x // 700))
    ]
    for result in collect_records(
        segment_series(create_points_df(spark, *curves), ["group"], Segmenter(1_000, 5))
    ):
        y = curves[result["group"]][1]
        prefix_sums = np.pad(
            np.cumsum([x**0, x, y, x * x, x * y, y * y], axis=1), ((0, 0), (1, 0))
        )
        min_cost = np.append(0, np.full(len(x), np.inf))
        for end in range(5, len(x) + 1):
            n, sx, sy, sxx, sxy, syy = prefix_sums[:, [end]] - prefix_sums[:, : end - 4]
            sse = syy - sy**2 / n - (sxy - sx * sy / n) ** 2 / (sxx - sx**2 / n)
            min_cost[end] = (min_cost[: end - 4] + sse).min() + 1_000
        segments = zip(
            *(np.split(axis, np.array(result["starts"][1:], int)) for axis in (x, y))
        )
        assert len(result["starts"]) > 1 and result["cost"] == pytest.approx(
            min_cost[-1], rel=1e-7
        )
        assert sum(segment_cost(*segment) for segment in segments) == pytest.approx(
            min_cost[-1], rel=1e-7
        )


def test_light_response(spark, trial):
    closures = run_sql_file("closure_air", trial).to_pandas()[
        [*CLOSURE_KEY, "plot_id", "mean_light"]
    ]
    closures = closures.merge(run_sql_file("closure_fluxes", trial).to_pandas())
    valid_by_plot = closures.dropna(subset=["mean_light", "co2_flux"]).groupby(
        "plot_id"
    )
    plots = {plot: rows for plot, rows in valid_by_plot if len(rows) >= 10}
    fits = {
        row["plot_id"]: row
        for row in collect_records(models.light_response_fit(spark, trial))
    }
    assert fits and fits.keys() == plots.keys()
    for plot, fit in fits.items():
        light = plots[plot]["mean_light"].to_numpy()
        flux = plots[plot]["co2_flux"].to_numpy()
        fitted = fit["respiration"] - fit["max_uptake"] * light / (
            light + fit["half_light"]
        )
        assert fit["closures"] == len(flux) and 50 <= fit["half_light"] <= 5_000
        assert fit["rmse"] == pytest.approx(
            np.sqrt(np.mean((flux - fitted) ** 2)), rel=1e-7
        )
        half_saturation_grid = np.geomspace(50, 5_000, 1_000)[:, None]
        assert (
            fit["rmse"]
            <= min_linear_fit_rmse(light / (light + half_saturation_grid), flux)
            * 1.0001
        )


@pytest.mark.parametrize("group_limit", [MAX_GROUP_ROWS.default, 5])
def test_chamber_day_effects(spark, awkward_trial, group_limit):
    with settings(spark, {MAX_GROUP_ROWS.key: group_limit}):
        actual = (
            models.chamber_day_effects(spark, awkward_trial)
            .toPandas()
            .set_index("chamber_id")
        )
    fluxes = (
        run_sql_file("ch4_fluxes", awkward_trial).to_pandas().query("ch4_flux > 0.01")
    )
    fluxes = fluxes.merge(pd.read_parquet(f"{awkward_trial}/plots.parquet"))
    y = np.log(fluxes["ch4_flux"])
    y -= y.groupby(fluxes["site_id"]).transform("mean")
    chamber_dummies = pd.get_dummies(fluxes["chamber_id"])
    day_dummies = pd.get_dummies(fluxes.groupby(["site_id", "flux_date"]).ngroup())
    design = np.hstack([chamber_dummies, day_dummies]).astype(float)
    effects = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ y)
    assert actual["closures"].to_dict() == chamber_dummies.sum().to_dict()
    expected = dict(zip(chamber_dummies.columns, np.exp(effects)))
    assert actual["chamber_factor"].to_dict() == pytest.approx(expected, rel=1e-8)


def test_anomaly_scores(spark, data_root):
    trial_dir = str(data_root / "sf0.01")
    linear_fits = (
        run_sql_file("closure_lines", trial_dir)
        .to_pandas()
        .query("times >= 10 and channel != 'n2o'")
    )
    slopes = linear_fits.pivot(
        index=CLOSURE_KEY, columns="channel", values="slope"
    ).dropna()
    analysers = pd.read_parquet(f"{trial_dir}/chambers.parquet").set_index(
        "chamber_id"
    )["analyser_id"]
    expected = {}
    for _, rows in slopes.groupby(slopes.index.get_level_values(0).map(analysers)):
        if len(rows) >= 20:
            z_scores = (rows - rows.mean()) / rows.std()
            scores = (z_scores * np.linalg.solve(z_scores.cov(), z_scores.T).T).sum(
                axis=1
            )
            expected |= scores.to_dict()
    actual = index_by_closure(models.closure_anomaly_scores(spark, trial_dir))
    assert actual and {
        key: row["score"] for key, row in actual.items()
    } == pytest.approx(expected)
    assert all(row["is_anomaly"] == (row["score"] > 18.47) for row in actual.values())


@pytest.mark.parametrize("co2_factor", [0, 2], ids=["constant", "collinear"])
def test_anomaly_scores_skip_analyser_with_singular_covariance(spark, co2_factor):
    rng = np.random.default_rng(4)
    rows = [
        make_reading(
            t, t % 12, ch4=ch4, co2=co2_factor * ch4, chamber_tc=tc, h2o_li7810=vapour
        )
        for t, (ch4, tc, vapour) in enumerate(rng.random((12 * 25, 3)))
    ]
    chambers = make_df(spark, [{"chamber_id": 1, "analyser_id": 1}], "chambers")
    assert compute_anomaly_scores(Closures(make_df(spark, rows)), chambers).isEmpty()
