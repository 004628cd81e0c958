"""Least-squares linear regression expressions that Spark partially aggregates before shuffling."""

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from lidwise.functions import ColumnOrName, as_column
from lidwise.functions.numbers import ZERO_TOLERANCE, is_finite, varies


class LineFit:
    """Aggregate expressions for a linear regression of a group's finite ``y`` values on ``x``.

    Slope, intercept and correlation are null with fewer than two distinct ``x`` values. Constant
    ``y`` gives a slope of exactly 0 and a null correlation.
    """

    def __init__(self, x: ColumnOrName, y: ColumnOrName):
        is_valid = is_finite(y)
        self.x = F.when(is_valid, as_column(x))
        self.y = F.when(is_valid, as_column(y))

    @property
    def points(self) -> Column:
        return F.count(self.y)

    @cached_property
    def slope(self) -> Column:
        ratio = F.try_divide(F.covar_pop(self.x, self.y), F.var_pop(self.x))
        return F.when(varies(self.x), F.when(varies(self.y), ratio).otherwise(0.0))

    @property
    def intercept(self) -> Column:
        return F.avg(self.y) - self.slope * F.avg(self.x)

    @property
    def correlation(self) -> Column:
        stddev_product = F.sqrt(F.var_pop(self.x)) * F.sqrt(F.var_pop(self.y))
        ratio = F.try_divide(F.covar_pop(self.x, self.y), stddev_product)
        return F.when(varies(self.x) & varies(self.y), ratio)

    @property
    def slope_error(self) -> Column:
        """The standard error of the slope, or null if the residual variance is negligible."""
        var_x = F.var_pop(self.x)
        var_y = F.var_pop(self.y)
        residual_var = var_y - F.pow(self.slope, 2) * var_x
        slope_var = F.try_divide(residual_var, (self.points - 2) * var_x)
        return F.when(
            varies(self.y) & (residual_var > ZERO_TOLERANCE * var_y), F.sqrt(slope_var)
        )

    @property
    def r2(self) -> Column:
        return F.pow(self.correlation, 2)
