"""Arithmetic on sensor values, any of which may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lidwise.functions import ColumnOrName, as_column

ZERO_TOLERANCE = 1e-9


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above them), and null for null."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(value, F.lit(None))


def snap_to_zero(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that sets values within ``ZERO_TOLERANCE`` of zero to 0."""
    return {
        name: F.expr(f"if(abs({name}) <= {ZERO_TOLERANCE}, 0, {name})")
        for name in columns
    }


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Return the exact integer quotient, rounded towards negative infinity."""
    value = as_column(value)
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def total(value: ColumnOrName) -> Column:
    """Return the group's sum, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def varies(value: ColumnOrName) -> Column:
    """Return whether the group's values differ. Unlike variance, this has no rounding error."""
    return F.max(value) > F.min(value)
