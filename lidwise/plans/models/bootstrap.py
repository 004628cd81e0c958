"""Bootstrap confidence intervals for each treatment's mean flux, resampled at the plot level."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidwise.plans.flux.reports import compute_plot_means
from lidwise.scratch import materialize


def bootstrap_treatment_intervals(
    fluxes: DataFrame,
    plots: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 5_000,
    seed: int = 0,
    shard_plots: int = 100_000,
) -> DataFrame:
    """Compute a reproducible percentile bootstrap interval for each treatment's mean over plots.

    A treatment's plots are hash-partitioned into shards. Each resample allocates its draws to the
    shards with a multinomial weighted by shard size, and each shard then samples its own plots.
    This is exactly equivalent to sampling with replacement, and no task needs more than one shard.
    The draws depend on ``seed`` and ``shard_plots``, but not on the session configuration.
    """
    plot_means = materialize(
        compute_plot_means(fluxes, plots).select("treatment", "plot_id", "plot_flux")
    )
    treatment_stats = plot_means.groupBy("treatment").agg(
        F.count("*").alias("plot_count"), F.avg("plot_flux").alias("mean_flux")
    )
    shard_count = F.ceil(F.col("plot_count") / shard_plots)
    shards = (
        plot_means.join(treatment_stats, "treatment")
        .groupBy("treatment", F.pmod(F.xxhash64("plot_id"), shard_count).alias("shard"))
        .agg(
            F.sort_array(F.collect_list("plot_flux")).alias("values"),
            F.count("*").alias("plots"),
        )
    )
    draws = (
        shards.drop("values")
        .groupBy("treatment")
        .applyInPandas(
            lambda shard_sizes: _allocate_draws_to_shards(
                shard_sizes, num_resamples, seed
            ),
            "treatment string, shard bigint, seed bigint, draws array<bigint>",
        )
    )
    resample_sums = F.pandas_udf(_compute_resample_sums, "array<double>")(
        "values", "draws", "seed"
    )
    ci_quantiles = {"ci_low": (1 - confidence) / 2, "ci_high": (1 + confidence) / 2}
    intervals = (
        shards.join(draws, ["treatment", "shard"])
        .select(
            "treatment", "plots", F.posexplode(resample_sums).alias("resample", "drawn")
        )
        .groupBy("treatment", "resample")
        .agg((F.sum("drawn") / F.sum("plots")).alias("mean"))
        .groupBy("treatment")
        .agg(
            *(
                F.expr(
                    f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY mean) AS {name}"
                )
                for name, quantile in ci_quantiles.items()
            )
        )
    )
    return treatment_stats.join(intervals, "treatment")


def _allocate_draws_to_shards(
    shards: pd.DataFrame, num_resamples: int, seed: int
) -> pd.DataFrame:
    shards = shards.sort_values("shard")
    rng = np.random.default_rng([seed, *shards["treatment"].iloc[0].encode()])
    sizes = shards.pop("plots").to_numpy()
    draws = rng.multinomial(sizes.sum(), sizes / sizes.sum(), size=num_resamples)
    return shards.assign(
        seed=rng.integers(2**62, size=len(shards)), draws=list(draws.T)
    )


def _compute_resample_sums(
    values: pd.Series, draws: pd.Series, seeds: pd.Series
) -> pd.Series:
    def compute_shard_sums(
        shard_values: np.ndarray, counts: np.ndarray, seed: int
    ) -> list[float]:
        rng = np.random.default_rng(seed)
        return [
            shard_values[rng.integers(len(shard_values), size=count)].sum()
            for count in counts
        ]

    return pd.Series(list(map(compute_shard_sums, values, draws, seeds)))
