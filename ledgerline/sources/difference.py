"""What changed between two deliveries of the same table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def delivery_difference(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows that two deliveries hold in different numbers, with ``change`` and ``copies``.

    A row is ``added`` or ``removed``; where rows with the same ``keys`` (none of
    them NULL) were both added and removed, they are a correction: ``new value``
    and ``old value``.  NULL equals NULL, and ``copies`` counts repeats.  Both tables need
    the same columns, none of them named like those of the result.

    Each distinct row is shuffled once to compare the deliveries; after that, only
    changed rows move.
    """
    columns = before.columns
    sides = [t.select(*columns).withColumn("_sign", F.lit(sign)) for t, sign in ((before, -1), (after, 1))]
    changed = sides[0].union(sides[1]).groupBy(*columns).agg(F.sum("_sign").alias("_moved")).where("_moved != 0")
    # Rows with a NULL key are never corrections, so each stands alone.
    unkeyed = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    alike = Window.partitionBy(*keys, F.when(unkeyed, F.xxhash64(*columns)))
    corrected = ~unkeyed & (F.min("_moved").over(alike) < 0) & (F.max("_moved").over(alike) > 0)
    pick = lambda new, old: F.when(F.col("_moved") > 0, new).otherwise(old)
    change = F.when(corrected, pick("new value", "old value")).otherwise(pick("added", "removed"))
    return changed.select(*columns, change.alias("change"), F.abs("_moved").alias("copies"))


def apply_difference(before: DataFrame, difference: DataFrame) -> DataFrame:
    """The later delivery, rebuilt from the earlier one and the difference."""
    columns = before.columns
    gained = F.col("change").isin("added", "new value")
    signed = [before.withColumn("_n", F.lit(1)), difference.select(*columns, F.when(gained, F.col("copies")).otherwise(-F.col("copies")).alias("_n"))]
    counts = reduce(DataFrame.union, signed).groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n > 0")
    return counts.select(*columns, F.explode(F.sequence(F.lit(1), "_n"))).select(*columns)
