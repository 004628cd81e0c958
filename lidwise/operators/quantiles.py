"""Exact quantiles for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.operators.numbering import number_rows_within_groups
from lidwise.settings import MAX_GROUP_ROWS


def group_quantiles(
    df: DataFrame, keys: list[str], value_col: str, probabilities: dict[str, float]
) -> DataFrame:
    """Return one row per group, with a linearly interpolated quantile for each named probability.

    Spark's ``percentile`` keeps a group's values in one task's memory, so it is used only after a
    count shows that every group is small. ``df`` is scanned twice; materialize it if it is costly.
    """
    values = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    limit = MAX_GROUP_ROWS.get(df.sparkSession)
    if not values.groupBy(*keys).count().filter(F.col("count") > limit).isEmpty():
        return sorted_quantiles(values, keys, value_col, probabilities)
    return values.groupBy(*keys).agg(
        *(
            F.percentile(value_col, prob).alias(name)
            for name, prob in probabilities.items()
        )
    )


def sorted_quantiles(
    df: DataFrame, keys: list[str], value_col: str, probabilities: dict[str, float]
) -> DataFrame:
    """Compute ``group_quantiles`` with a distributed sort, interpolating between adjacent ranks."""

    def quantile(prob: float) -> Column:
        rank = (F.col("group_rows") - 1) * prob
        lower = F.max(F.when(F.col("position") == F.floor(rank), F.col(value_col)))
        upper = F.max(F.when(F.col("position") == F.ceil(rank), F.col(value_col)))
        weight = F.max(rank - F.floor(rank))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    values = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    return (
        number_rows_within_groups(values, keys, [value_col])
        .groupBy(*keys)
        .agg(*(quantile(prob).alias(name) for name, prob in probabilities.items()))
    )
