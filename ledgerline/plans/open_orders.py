"""Orders waiting to be shipped, day by day.

A line that is open from one day to another is two events, one at either end.
Events are summed by day, and a running total over the calendar gives what is
open, so the work doesn't depend on how long lines stay open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import DEFAULT_AS_OF, as_date

MONEY = "decimal(38,6)"


def _events(spans: DataFrame, **measures: Column) -> DataFrame:
    """Per day, by how much each measure of the spans ``[first, after)`` changes."""
    ends = F.explode(F.array(*[F.struct(F.col(day).alias("day"), F.lit(sign).alias("sign")) for day, sign in (("first", 1), ("after", -1))]))
    events = spans.select(*[m.alias(n) for n, m in measures.items()], ends.alias("end"))
    return events.groupBy("end.day").agg(*[F.sum(F.col(n) * F.col("end.sign")).alias(n) for n in measures])


def _uncovered(spans: DataFrame, key: str) -> DataFrame:
    """The spans of each key, each without the days that those starting before it cover."""
    earlier = Window.partitionBy(key).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.where(F.col(key).isNotNull()).select(key, "first", "after", F.max("after").over(earlier).alias("_covered"))
    return spans.select(F.greatest("first", "_covered").alias("first"), "after").where("first < after")


def open_orders_by_day(sales: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """``day, open_orders, open_lines, open_sales`` for every day from the first open line to the day before ``as_of``.

    Takes cleaned sales lines.  A line is open from its order date to the day
    before it is shipped; lines without either date are left out.  An order is open while any of
    its lines is.
    """
    spans = sales.where("sls_ship_dt > sls_order_dt").select("sls_ord_num", F.col("sls_order_dt").alias("first"), F.col("sls_ship_dt").alias("after"), F.col("sls_sales").try_cast(MONEY).alias("sales"))
    lines = _events(spans, open_lines=F.lit(1), open_sales=F.coalesce("sales", F.lit(0).cast(MONEY)))
    orders = _events(_uncovered(spans, "sls_ord_num"), open_orders=F.lit(1))
    last = F.date_sub(F.lit(as_date(as_of)), 1)
    days = spans.agg(F.min("first").alias("start")).where(F.col("start") <= last).select(F.explode(F.sequence("start", last)).alias("day"))
    # One row per calendar day from here on.
    until = Window.orderBy("day")
    total = lambda c, kind: F.coalesce(F.sum(c).over(until), F.lit(0)).cast(kind).alias(c)
    return days.join(lines, "day", "left").join(orders, "day", "left").select("day", total("open_orders", "long"), total("open_lines", "long"), total("open_sales", "double"))
