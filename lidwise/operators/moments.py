"""Least-squares linear regression per group, computed by merging partial aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidwise.functions.regression import LineFit
from lidwise.operators.series import Series

MOMENT_TYPES = {
    "points": "bigint",
    **dict.fromkeys(["mean_x", "mean_y", "var_x", "var_y", "covariance"], "double"),
    **dict.fromkeys(["min_x", "max_x", "min_y", "max_y"], "double"),
}


def moment_aggs(line_fit: LineFit) -> list[Column]:
    """Return the partial aggregate expressions for a line fit, named as in ``MOMENT_TYPES``."""
    x, y = line_fit.x, line_fit.y
    aggregates = [
        line_fit.points,
        *(F.avg(x), F.avg(y), F.var_pop(x), F.var_pop(y), F.covar_pop(x, y)),
        *(F.min(x), F.max(x), F.min(y), F.max(y)),
    ]
    return [agg.alias(name) for name, agg in zip(MOMENT_TYPES, aggregates)]


def merge_line_fits(
    partials: DataFrame, series: Series, *aggregates: Column
) -> DataFrame:
    """Merge the partial aggregates of each series into its ``points``, ``slope`` and ``r2``.

    Partials are centred on the series' overall means to avoid precision loss with large offsets.
    """
    centred = series.with_overall(
        partials,
        all_points=F.sum("points"),
        all_x=F.expr("sum(points * mean_x)"),
        all_y=F.expr("sum(points * mean_y)"),
    ).selectExpr(
        "*", *(f"mean_{v} - try_divide(all_{v}, all_points) AS d{v}" for v in "xy")
    )
    slope = "CASE WHEN x_varies THEN if(y_varies, try_divide(sxy, sxx), 0) END"
    r2 = "CASE WHEN x_varies AND y_varies THEN try_divide(sxy, sxx) * try_divide(sxy, syy) END"
    return (
        centred.groupBy(*series.keys)
        .agg(
            *aggregates,
            F.expr("sum(points) AS points"),
            F.expr("sum(points * (var_x + dx * dx)) AS sxx"),
            F.expr("sum(points * (var_y + dy * dy)) AS syy"),
            F.expr("sum(points * (covariance + dx * dy)) AS sxy"),
            F.expr("max(max_x) > min(min_x) AS x_varies"),
            F.expr("max(max_y) > min(min_y) AS y_varies"),
        )
        .withColumns({"slope": F.expr(slope), "r2": F.expr(r2)})
        .drop("sxx", "syy", "sxy", "x_varies", "y_varies")
    )
