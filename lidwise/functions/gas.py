"""Convert concentration slopes to fluxes using the ideal gas law."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lidwise.functions import ColumnOrName, as_column
from lidwise.functions.numbers import finite

GAS_CONSTANT = 8.314  # J / (mol K)
ZERO_CELSIUS = 273.15  # K
PASCALS_PER_HPA = 100

# Conversion factors from nmol/m2/s to kg/ha/day.
KG_PER_HA_DAY = {"ch4": 0.01385856, "n2o": 0.03802464}

# 100-year global warming potential (GWP100), in kg CO2-equivalent per kg of gas.
WARMING_POTENTIAL = {"ch4": 27, "n2o": 273}

AIR_SUM_TYPES = {
    "tc_sum": "double",
    "tc_count": "bigint",
    "hpa_sum": "double",
    "hpa_count": "bigint",
}


def air_mean_aggs() -> list[Column]:
    """Return aggregates for mean chamber temperature and pressure, aliased as ``flux`` expects."""
    return [
        F.avg(finite("chamber_tc")).alias("mean_tc"),
        F.avg(finite("ps01")).alias("mean_hpa"),
    ]


def air_sum_aggs() -> list[Column]:
    """Return partial aggregates (sums and counts) for a closure, named as in ``AIR_SUM_TYPES``."""
    temperature = finite("chamber_tc")
    pressure = finite("ps01")
    aggs = [
        F.sum(temperature),
        F.count(temperature),
        F.sum(pressure),
        F.count(pressure),
    ]
    return [agg.alias(name) for name, agg in zip(AIR_SUM_TYPES, aggs)]


def merged_air_mean_aggs() -> list[Column]:
    """Merge a closure's partial ``air_sum_aggs`` results into the ``air_mean_aggs`` columns."""
    return [
        F.expr("try_divide(sum(tc_sum), sum(tc_count)) AS mean_tc"),
        F.expr("try_divide(sum(hpa_sum), sum(hpa_count)) AS mean_hpa"),
    ]


def flux(slope: ColumnOrName) -> Column:
    """Return the flux per unit ground area, or null if it is not finite.

    A slope in ppb/s gives nmol/m2/s, and ppm/s gives micromol/m2/s. Requires the ``mean_tc``,
    ``mean_hpa``, ``volume_m3`` and ``area_m2`` columns.
    """
    numerator = (
        as_column(slope) * PASCALS_PER_HPA * F.col("mean_hpa") * F.col("volume_m3")
    )
    denominator = GAS_CONSTANT * (F.col("mean_tc") + ZERO_CELSIUS) * F.col("area_m2")
    return finite(F.try_divide(numerator, denominator))
