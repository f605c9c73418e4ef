"""Least-squares trends and seasonal forecasts of monthly series.

Series are short (one point per month per group), so the fitting runs as
windows partitioned by group over already-aggregated months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import months_between_calendar


def month_index(month_col: str, origin: dt.date) -> "F.Column":
    """Whole months from ``origin`` (a first of month) to ``month_col``."""
    return months_between_calendar(F.lit(origin), F.col(month_col))


def linear_trend(series: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Per group: number of points, slope and intercept of the least-squares line.

    Centred sums keep the fit stable for large values.  Points with a NULL ``y``
    don't count, but a group that has no others keeps its row.  With fewer than two
    distinct x values the slope and intercept are NULL.
    """
    w = Window.partitionBy(group)
    centred = (series.withColumn(x, F.when(F.col(y).isNotNull(), F.col(x)))
               .withColumn("_xbar", F.avg(x).over(w)).withColumn("_ybar", F.avg(y).over(w)))
    fit = centred.groupBy(group).agg(
        F.count(y).alias("months"),
        F.sum((F.col(x) - F.col("_xbar")) * (F.col(y) - F.col("_ybar"))).alias("_sxy"),
        F.sum((F.col(x) - F.col("_xbar")) ** 2).alias("_sxx"),
        F.first("_xbar").alias("_xbar"), F.first("_ybar").alias("_ybar"))
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    return fit.select(group, "months", slope.alias("slope"),
                      (F.col("_ybar") - slope * F.col("_xbar")).alias("intercept"))


def seasonal_forecast(series: DataFrame, group: str, month: str, y: str, origin: dt.date,
                      start: dt.date, horizon: int = 12) -> DataFrame:
    """Forecast the ``horizon`` months from ``start`` (a first of month) on,
    learning from the months before it only.

    Model per group: y = level of the calendar month + slope x month index.
    The slope is fitted jointly with the twelve levels (least squares with
    the data centred within each calendar month), so a seasonal pattern does
    not leak into the trend; with no month of the year seen twice it falls
    back to the plain least-squares slope, and with a single month to 0.  A
    calendar month never seen takes the overall level.  ``trend`` is the
    overall line and ``seasonal`` the calendar month's offset from it.
    Forecasts are not negative.  Everything runs as windows and aggregations
    keyed by group, so a NULL group is kept like any other.
    """
    first_x = (start.year - origin.year) * 12 + (start.month - origin.month)
    g, gm = Window.partitionBy(group), Window.partitionBy(group, "_moy")
    x, yy = F.col("_x"), F.col(y)
    pts = (series.where(yy.isNotNull() & (F.col(month) < F.lit(start)))
           .withColumn("_x", month_index(month, origin))
           .withColumn("_moy", F.month(month))
           .withColumn("_xbar", F.avg("_x").over(g)).withColumn("_ybar", F.avg(y).over(g))
           .withColumn("_xm", F.avg("_x").over(gm)).withColumn("_ym", F.avg(y).over(gm)))
    per_group_sums = pts.groupBy(group).agg(
        F.sum((x - F.col("_xm")) * (yy - F.col("_ym"))).alias("_wxy"),
        F.sum((x - F.col("_xm")) ** 2).alias("_wxx"),
        F.sum((x - F.col("_xbar")) * (yy - F.col("_ybar"))).alias("_sxy"),
        F.sum((x - F.col("_xbar")) ** 2).alias("_sxx"),
        F.first("_xbar").alias("_xbar"), F.first("_ybar").alias("_ybar"),
        # at most twelve (month of year, mean x, mean y) entries per group
        F.collect_set(F.struct("_moy", "_xm", "_ym")).alias("_months"))
    slope = F.coalesce(F.when(F.col("_wxx") > 0, F.col("_wxy") / F.col("_wxx")),
                       F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx")), F.lit(0.0))
    fitted = (per_group_sums.withColumn("_slope", slope)
              .withColumn("_icpt", F.col("_ybar") - F.col("_slope") * F.col("_xbar"))
              .withColumn("_levels", F.map_from_entries(F.transform(
                  "_months", lambda m: F.struct(m["_moy"], m["_ym"] - F.col("_slope") * m["_xm"])))))
    ahead = (fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("_x", F.lit(first_x - 1) + F.col("horizon"))
             .withColumn("forecast_month", F.add_months(F.lit(origin), F.col("_x").cast("int"))))
    trend = F.col("_icpt") + F.col("_slope") * F.col("_x")
    level = F.element_at(F.col("_levels"), F.month("forecast_month"))
    seasonal = F.coalesce(level - F.col("_icpt"), F.lit(0.0))
    return ahead.select(group, "forecast_month", "horizon",
                        F.greatest(trend + seasonal, F.lit(0.0)).alias("forecast_sales"),
                        trend.alias("trend"), seasonal.alias("seasonal"))
