"""Distinct customers of any period, from one stored sketch per day.

A HyperLogLog sketch summarizes the customers of a day in a few kilobytes, and
sketches merge: those of a period give its distinct customers, without reading
the sales again.  New lines only add sketches, also for days already there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import DEFAULT_AS_OF, as_date

# 2 ** PRECISION registers: a standard error of 0.8 %.
PRECISION = 14
SCHEMA = "day date, customers binary"


def add_days(sales: DataFrame, table: str, as_of: dt.date | str = DEFAULT_AS_OF) -> None:
    """Summarize cleaned sales lines by day and append the sketches to the table at path ``table``.

    Lines without a customer or an order date, or dated ``as_of`` or later, are left
    out.  Lines that were added before do no harm, as sketches count each customer once.
    """
    dated = sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") < F.lit(as_date(as_of))))
    sketches = dated.groupBy(F.col("sls_order_dt").alias("day")).agg(F.hll_sketch_agg("sls_cust_id", PRECISION).alias("customers"))
    sketches.write.mode("append").parquet(table)


def _stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(table)


def customers_between(spark: SparkSession, table: str, first: dt.date | str, last: dt.date | str) -> float:
    """The estimated number of distinct customers from ``first`` to ``last``, both included."""
    days = _stored(spark, table).where(F.col("day").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return float(days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0))).first()[0])


def _merged(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))


def rolling_customers(spark: SparkSession, table: str, periods: Sequence[int] = (30, 365), as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """For every day from the first with sales to the day before ``as_of``: ``day`` and ``customers_<n>_days`` for the ``n`` days that end with it.

    Sketches of 2, 4, 8, ... days are merged from two halves each.  As merging
    counts nobody twice, two of these that overlap cover a period of any length.
    """
    daily = _stored(spark, table).groupBy("day").agg(F.hll_union_agg("customers").alias("days_1"))
    last = F.date_sub(F.lit(as_date(as_of)), 1)
    # One row per calendar day, and no more than their sketches in the window.
    out = daily.agg(F.min("day").alias("first")).where(F.col("first") <= last).select(F.explode(F.sequence("first", last)).alias("day")).join(daily, "day", "left")
    before = Window.orderBy("day")
    span = 1
    while 2 * span <= max(periods):
        out = out.withColumn(f"days_{2 * span}", _merged(F.col(f"days_{span}"), F.lag(f"days_{span}", span).over(before)))
        span *= 2
    for n in periods:
        half = 1 << n.bit_length() - 1
        sketch = _merged(F.col(f"days_{half}"), F.lag(f"days_{half}", n - half).over(before))
        out = out.withColumn(f"customers_{n}_days", F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double"))
    return out.select("day", *[f"customers_{n}_days" for n in periods])
