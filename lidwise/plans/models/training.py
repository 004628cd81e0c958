"""Deterministic model training with Spark ML."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.functions import ColumnOrName
from lidwise.functions.clock import calendar_date

_ROWS_PER_PARTITION = 50_000


def is_holdout(time_col: str) -> Column:
    """Return whether a row is in the holdout set, which is every fourth day of the month."""
    return F.dayofmonth(calendar_date(time_col)) % 4 == 0


def to_feature_vector(values: ColumnOrName) -> Column:
    """Convert an array to a vector, casting to float to remove noise caused by summation order."""
    return array_to_vector(F.transform(values, lambda value: value.cast("float")))


def fit_deterministically(
    df: DataFrame, keys: list[str], *estimators: Estimator
) -> list[Model]:
    """Fit each estimator on ``df``. Return an empty list if ``df`` is empty.

    Spark ML seeds its sampling per partition. Repartitioning and sorting by the unique ``keys``,
    with a partition count derived only from the row count, makes the model depend only on the data.
    """
    row_count = df.count()
    if not row_count:
        return []
    num_partitions = -(-row_count // _ROWS_PER_PARTITION)
    partitioned_df = (
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        return [estimator.fit(partitioned_df) for estimator in estimators]
    finally:
        partitioned_df.unpersist()
