"""Compute rates of change and fluxes from gas concentrations during chamber closures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.functions.clock import MICROS_PER_SECOND, seconds, seconds_between
from lidwise.functions.gas import flux, air_mean_aggs
from lidwise.functions.numbers import finite, floor_div, is_finite, snap_to_zero
from lidwise.functions.regression import LineFit
from lidwise.operators.closures import Closures
from lidwise.operators.moments import merge_line_fits, moment_aggs
from lidwise.operators.series import Series, ShortSeries
from lidwise.schemas import CLOSURE_KEY, GASES, PERIOD_COLUMNS, PERIOD_TYPES
from lidwise.sinks.store import BY_START_MONTH, Store, Table

FLUX_COLUMNS = [f"{gas}_flux" for gas in GASES]
FLUXES = Table(
    "closure_fluxes",
    PERIOD_TYPES | dict.fromkeys(["mean_tc", "mean_hpa", *FLUX_COLUMNS], "double"),
    BY_START_MONTH,
    sort_by=CLOSURE_KEY,
)


def gas_slopes(closures: Closures) -> DataFrame:
    """Fit a least-squares line against elapsed seconds for each closure and gas, with its r2."""
    line_fits = {gas: LineFit("elapsed", gas) for gas in GASES}
    fit_structs = [
        F.struct(
            F.lit(gas).alias("gas"),
            fit.points.alias("points"),
            fit.slope.alias("slope"),
            fit.intercept.alias("intercept"),
            fit.r2.alias("r2"),
        )
        for gas, fit in line_fits.items()
    ]
    return (
        closures.readings()
        .groupBy(*CLOSURE_KEY)
        .agg(F.array(*fit_structs).alias("fits"))
        .select(*CLOSURE_KEY, F.inline("fits"))
        .withColumns(snap_to_zero("slope", "intercept", "r2"))
    )


def closure_fluxes(
    closures: Closures, chambers: DataFrame, gases: list[str] = GASES
) -> DataFrame:
    """Compute each closure's ``<gas>_flux``, with its plot and mean air and light conditions.

    Uptake is negative. A flux is null with fewer than two distinct timestamps or no chamber size.
    """
    mean_light = F.avg(F.when(F.col("ppfd") >= 0, finite("ppfd"))).alias("mean_light")
    return (
        closures.readings()
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            *air_mean_aggs(),
            mean_light,
            *(LineFit("elapsed", gas).slope.alias(gas) for gas in gases),
        )
        .join(chambers, "chamber_id", "left")
        .select(
            *PERIOD_COLUMNS,
            "plot_id",
            "mean_tc",
            "mean_hpa",
            "mean_light",
            *(flux(gas).alias(f"{gas}_flux") for gas in gases),
        )
    )


def ch4_fluxes(closures: Closures, chambers: DataFrame) -> DataFrame:
    """Return closures with a non-null CH4 flux, the input to most reports and models."""
    return closure_fluxes(closures, chambers, ["ch4"]).filter("ch4_flux IS NOT NULL")


def store_fluxes(store: Store, fluxes: DataFrame) -> None:
    """Overwrite the ``FLUXES`` table, which is partitioned by month."""
    with store.update() as update:
        update.replace(FLUXES, fluxes.withColumns(snap_to_zero(*FLUX_COLUMNS)))


def compute_detection_limits(
    closures: Closures, chambers: DataFrame, num_std_errors: float = 3
) -> DataFrame:
    """Compute the flux and minimum detectable flux for each closure and gas.

    The limit is ``num_std_errors`` standard errors of the slope, converted to a flux. It assumes
    independent residuals, so it is too low for nonlinear curves or ebullition. Gases with no
    scatter (e.g. a stuck sensor or two repeated readings) give no noise estimate and are dropped.
    """
    line_fits = {gas: LineFit("elapsed", gas) for gas in GASES}
    fit_structs = [
        F.struct(
            F.lit(gas).alias("gas"),
            fit.slope.alias("slope"),
            fit.slope_error.alias("error"),
        )
        for gas, fit in line_fits.items()
    ]
    return (
        closures.readings()
        .groupBy(*CLOSURE_KEY)
        .agg(*air_mean_aggs(), F.array(*fit_structs).alias("fits"))
        .join(chambers, "chamber_id")
        .select("*", F.inline("fits"))
        .withColumns(
            {
                "flux": flux("slope"),
                "detection_limit": flux(num_std_errors * F.col("error")),
            }
        )
        .select(*CLOSURE_KEY, "gas", "flux", "detection_limit")
        .dropna()
        .withColumn("is_detected", F.expr("abs(flux) > detection_limit"))
    )


def dry_air_flux(closures: Closures, chambers: DataFrame) -> DataFrame:
    """Compute CH4 flux with and without the water vapour dilution correction."""
    vapour = F.col("h2o_li7810") / 1e6
    has_finite_inputs = is_finite("ch4") & is_finite("chamber_tc") & is_finite("ps01")
    dry_slope = LineFit("elapsed", F.try_divide("ch4", 1 - vapour)).slope * (
        1 - F.avg(vapour)
    )
    return (
        closures.readings()
        .filter(has_finite_inputs & (vapour >= 0) & (vapour < 1))
        .groupBy(*CLOSURE_KEY)
        .agg(
            *air_mean_aggs(),
            F.count("*").alias("points"),
            LineFit("elapsed", "ch4").slope.alias("wet"),
            dry_slope.alias("dry"),
        )
        .join(chambers, "chamber_id")
        .withColumns({"wet_flux": flux("wet"), "dry_flux": flux("dry")})
        .select(*CLOSURE_KEY, "points", "wet_flux", "dry_flux")
        .dropna()
        .withColumns(snap_to_zero("wet_flux", "dry_flux"))
    )


def best_linear_window(
    closures: Closures,
    step_seconds: int = 10,
    steps_per_window: int = 6,
    min_timestamps: int = 10,
) -> DataFrame:
    """Find each closure's sliding window (one minute by default) with the highest CH4 r2.

    Readings are pre-aggregated into cells shared by overlapping windows: even cells hold the window
    boundaries and odd cells the intervals between them. Near ties resolve to the earliest window.
    """

    def select_best_window(readings: DataFrame, series: Series) -> DataFrame:
        steps = F.col("elapsed") / step_seconds
        cell = F.col("cell")
        total_steps = F.floor(
            seconds_between("active_start", "active_end") / step_seconds
        )
        windows_with_cell = F.sequence(
            F.ceil(cell / 2) - steps_per_window, F.floor(cell / 2)
        )
        cells = (
            readings.filter(is_finite("ch4"))
            .groupBy(*PERIOD_COLUMNS, (F.floor(steps) + F.ceil(steps)).alias("cell"))
            .agg(
                *moment_aggs(LineFit("elapsed", "ch4")),
                F.count_distinct("micros").alias("times"),
            )
            .withColumn("last_window", total_steps - steps_per_window)
            .withColumn("window_no", F.explode(windows_with_cell))
            .filter("window_no BETWEEN 0 AND last_window")
        )
        window_series = ShortSeries([*CLOSURE_KEY, "window_no"], "cell")
        window_fits = merge_line_fits(
            cells, window_series, F.sum("times").alias("times")
        )
        candidates = window_fits.filter(
            (F.col("times") >= min_timestamps) & F.col("r2").isNotNull()
        )
        window_start = F.col("active_start") + seconds(step_seconds) * F.col(
            "best.window_no"
        )
        return (
            series.with_overall(candidates, highest=F.max("r2"))
            .filter("r2 >= highest - 1e-9")
            .groupBy(*CLOSURE_KEY)
            .agg(F.min(F.struct("window_no", "points", "slope", "r2")).alias("best"))
            .select(*CLOSURE_KEY, window_start.alias("window_start"), "best.*")
            .drop("window_no")
        )

    return closures.analyse(select_best_window)


def resample(
    closures: Closures, grid_seconds: int = 5, max_gap_seconds: int = 30
) -> DataFrame:
    """Resample CH4 to a regular grid from each closure's start, interpolating only short gaps."""
    grid_micros = grid_seconds * MICROS_PER_SECOND

    def interpolate_to_grid(readings: DataFrame, series: Series) -> DataFrame:
        points = (
            readings.filter(is_finite("ch4"))
            .groupBy(*CLOSURE_KEY, "micros", "elapsed_micros")
            .agg(F.avg("ch4").alias("ch4"))
        )
        # Each point covers the grid times from its own (inclusive) to the next point's (exclusive).
        offset = F.col("elapsed_micros")
        gap = F.col("next.micros") - F.col("micros")
        coverage = F.when(
            gap <= max_gap_seconds * MICROS_PER_SECOND, gap - 1
        ).otherwise(0)
        first = floor_div(offset + (grid_micros - 1), grid_micros)
        last = floor_div(offset + coverage, grid_micros)
        delta_micros = F.col("step") * grid_micros - offset
        delta_ch4 = (F.col("next.ch4") - F.col("ch4")) * (delta_micros / gap)
        return (
            series.with_neighbours(points, "micros", "ch4")
            .withColumn(
                "step", F.explode(F.when(first <= last, F.sequence(first, last)))
            )
            .select(
                *CLOSURE_KEY,
                (F.col("step") * grid_seconds).alias("offset_seconds"),
                (F.col("ch4") + F.when(delta_micros > 0, delta_ch4).otherwise(0)).alias(
                    "ch4"
                ),
            )
        )

    return closures.analyse(interpolate_to_grid)
