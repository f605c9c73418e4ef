"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, *,
                   nulls_newest: bool = True) -> DataFrame:
    """One row per non-NULL key: the one with the greatest ``order`` value.

    A NULL ``order`` counts as newer than any value when ``nulls_newest``.
    Rows with a NULL key are dropped.  Ties between different rows are broken
    by the remaining columns, so the result is deterministic.

    Written as an aggregation of ``max(struct(...))`` rather than a
    ``row_number`` window: the partial aggregate runs before the shuffle, so a
    key with many versions sends one row per map task, not all of them.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    rank_fields = [F.col(order).isNull().alias("_null_order")] if nulls_newest else []
    packed = F.struct(*rank_fields, F.col(order).alias("_order"), *[F.col(c) for c in others])
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    best = df.where(cond).groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in others]) \
               .select(*df.columns)
