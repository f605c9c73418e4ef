"""Global order statistics without a single-partition window.

A global ``row_number()`` or ``rank()`` over the whole table runs in one
task.  Here the order column is cut into value ranges at approximate
quantiles (computed once and frozen as a literal), rows are numbered inside
their range with a window partitioned by range, and each range adds the
exact number of rows in the ranges before it, looked up in a broadcast table
with one row per range.  The result is exact whatever the cut points are;
they only balance the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET, _OFFSET, _TOTAL = "_range_id", "_range_offset", "_range_total"


def _range_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(1, int(conf))


def _cut_points(df: DataFrame, cols: list[str], ranges: int) -> list[list[float]]:
    """Approximate quantile cut points of each column, from one aggregate over ``df``.

    The driver receives ``ranges - 1`` numbers per column, whatever the data size.
    """
    if ranges <= 1:
        return [[] for _ in cols]
    probs = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 4 * ranges).alias(c)
                   for c in cols]).first()
    return [sorted(set(row[c] or [])) for c in cols]


def _range_id(value: Column, points: list[float]) -> Column:
    """How many cut points lie below ``value``; NULLs come after all ranges.

    A binary search in one literal array, so the expression stays as small for
    thousands of ranges as for a few.
    """
    if not points:
        return F.when(value.isNull(), 1).otherwise(0)
    cuts = F.split(F.lit(",".join(map(repr, points))), ",").cast("array<double>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(points).bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(cuts, at + step - 1) < value.cast("double"), step).otherwise(0))
    return F.when(value.isNull(), len(points) + 1).otherwise(below)


def _offsets(counts: DataFrame) -> DataFrame:
    """Per ordering and range: rows in the ordering's earlier ranges, and its total.

    ``counts`` holds ``_spec`` (the ordering), the range and ``count``.
    """
    per_range = counts.groupBy("_spec", _BUCKET).agg(F.sum("count").alias("count"))
    # One row per range: windows over it are small by construction.
    before = Window.partitionBy("_spec").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return per_range.select("_spec", _BUCKET,
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET),
                            F.sum("count").over(Window.partitionBy("_spec")).alias(_TOTAL))


def dense_key(df: DataFrame, order: str, name: str, *, ranges: int | None = None,
              cut_source: DataFrame | None = None) -> DataFrame:
    """Add ``name`` numbering all rows 1..N without gaps in ascending ``order``.

    NULLs come last; rows with equal ``order`` take consecutive numbers in an
    unspecified order.  ``cut_source`` may be any cheaper DataFrame with an
    ``order`` column of a similar distribution (say, the raw key column the
    rows came from); it only balances the ranges, exactness never depends on it.
    """
    ranges = ranges or _range_count(df)
    (points,) = _cut_points(cut_source if cut_source is not None else df, [order], ranges)
    ranged = df.withColumn(_BUCKET, _range_id(F.col(order), points))
    w = Window.partitionBy(_BUCKET).orderBy(F.col(order).asc_nulls_last())
    numbered = ranged.withColumn("_rn", F.row_number().over(w))
    offsets = _offsets(ranged.select(F.lit(0).alias("_spec"), _BUCKET, F.lit(1).alias("count"))).drop("_spec", _TOTAL)
    out = numbered.join(F.broadcast(offsets), _BUCKET)
    return out.withColumn(name, (F.col(_OFFSET) + F.col("_rn")).cast("long")).select(name, *df.columns)


def count_beyond(df: DataFrame, specs: list[tuple[str, str, bool]], *, total: str | None = None,
                 ranges: int | None = None) -> DataFrame:
    """For each ``(column, name, descending)`` add ``name``: how many rows have a
    strictly smaller value in ``column`` (strictly larger when descending).
    Optionally add the row count as ``total``.  Rows with a NULL value count
    after all others.

    Rows are first counted per distinct value, so a value that many rows share
    is one row in the running sums; these are then joined back to the rows.
    """
    ranges = ranges or _range_count(df)
    # Descending columns are negated, so that every ordering ascends.
    signed = {f"_v{i}": (-F.col(c) if desc else F.col(c)).cast("double") for i, (c, _, desc) in enumerate(specs)}
    values = df.select(*[v.alias(n) for n, v in signed.items()])
    points = _cut_points(values, list(signed), ranges)
    counts = (values.select(F.explode(F.array(*[F.struct(F.lit(i).alias("_spec"), F.col(n).alias("_value"))
                                                for i, n in enumerate(signed)])).alias("_s"))
              .groupBy("_s._spec", "_s._value").count())
    range_id = F.coalesce(*[F.when(F.col("_spec") == i, _range_id(F.col("_value"), p)) for i, p in enumerate(points)])
    ranged = counts.withColumn(_BUCKET, range_id)
    before = Window.partitionBy("_spec", _BUCKET).orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    beyond = (ranged.withColumn("_within", F.coalesce(F.sum("count").over(before), F.lit(0)))
              .join(F.broadcast(_offsets(ranged)), ["_spec", _BUCKET]))
    out = df
    for i, ((_, name, _), value) in enumerate(zip(specs, signed.values())):
        totals = [F.col(_TOTAL).alias(total)] if total and i == 0 else []
        mine = beyond.where(F.col("_spec") == i).select("_value", (F.col(_OFFSET) + F.col("_within")).alias(name), *totals)
        out = out.join(mine, value.eqNullSafe(F.col("_value"))).drop("_value")
    return out
